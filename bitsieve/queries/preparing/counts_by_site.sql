WITH $site_counts, $buckets
SELECT site_id, bucket, coalesce(n, 0) AS n, coalesce(listed, 0) AS listed
FROM (SELECT DISTINCT site_id FROM count_lines) CROSS JOIN buckets
LEFT JOIN site_counts USING (site_id, bucket)
