WITH $files, $site_counts, $buckets,
wanted AS (
    SELECT {'site_id': site_id, 'bucket': bucket} AS grp, coalesce(n, 0) AS n, 'murmur2' AS scheme,
           0.4 AS p
    FROM (SELECT site_id FROM count_lines UNION SELECT site_id FROM filter_files) CROSS JOIN buckets
    LEFT JOIN site_counts USING (site_id, bucket)
),
$sized
SELECT grp.site_id, grp.bucket, n, s.m AS expected_m, s.k AS expected_k, f.m AS found_m,
       f.k AS found_k,
       if(f.m != s.m OR f.k != s.k, 'other_shape', coalesce(f.status, 'missing')) AS status
FROM shapes s LEFT JOIN files f ON f.site_id = grp.site_id AND f.bucket = grp.bucket
