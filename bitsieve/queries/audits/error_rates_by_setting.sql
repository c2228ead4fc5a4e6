WITH $dump, $buckets,
cases AS (
    SELECT {'setting_id': setting_id, 'bucket': bucket} AS grp, bucket, scheme, p
    FROM buckets, filter_settings
    WHERE scheme IN ('murmur2', 'murmur3') AND p > 0 AND p < 1
),
entries AS (SELECT grp, title_id AS key FROM cases JOIN dump USING (bucket)),
wanted AS (
    SELECT grp, count(key) AS n, scheme, p FROM cases LEFT JOIN entries USING (grp) GROUP BY ALL
),
$sized, $filled,
tests AS (SELECT grp, title_id AS key FROM cases JOIN dump ON cases.bucket != dump.bucket),
$accepted
SELECT s.grp.setting_id, s.grp.bucket, n, m, k, count(a.key) AS false_positives,
       count(a.key) / nullif(count(t.key), 0) AS fp_rate
FROM shapes s
LEFT JOIN tests t ON t.grp = s.grp
LEFT JOIN accepted a ON a.grp = t.grp AND a.key = t.key
GROUP BY ALL
