WITH $bucket_filters, $filled, $row_audit, $buckets
SELECT bucket, if(grp IS NULL, 0 / nullif((SELECT count(*) FROM rated), 0), fp_rate) AS fp_rate
FROM buckets LEFT JOIN audited ON grp = bucket
