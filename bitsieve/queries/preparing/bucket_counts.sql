WITH $rated, $buckets
SELECT bucket, count(title_id) AS n
FROM buckets LEFT JOIN rated USING (bucket)
GROUP BY bucket
ORDER BY bucket
