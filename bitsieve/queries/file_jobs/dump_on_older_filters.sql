WITH $dump, $rated,
entries AS (SELECT bucket AS grp, title_id AS key FROM rated),
$ten_counts,
wanted AS (SELECT *, 'murmur2' AS scheme, 0.4 AS p FROM ten_counts),
$sized, $filled,
tests AS (SELECT grp, title_id AS key FROM shapes JOIN dump ON bucket != grp),
$accepted
SELECT s.grp AS bucket, m, k, count(t.key) AS negatives, count(a.key) AS false_positives
FROM shapes s
LEFT JOIN tests t ON t.grp = s.grp
LEFT JOIN accepted a ON a.grp = t.grp AND a.key = t.key
GROUP BY ALL
