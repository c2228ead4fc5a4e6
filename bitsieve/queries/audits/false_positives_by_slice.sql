WITH $rated,
slices AS MATERIALIZED (
    WITH RECURSIVE shapes AS (SELECT 0 AS grp, 'murmur2' AS scheme, 16 AS m, 1 AS k),
    pairs AS (SELECT DISTINCT 0 AS grp, title_id AS key FROM rated),
    $positions
),
entries AS (
    SELECT {'bucket': bucket, 'slice_no': pos::INT} AS grp, key
    FROM rated JOIN slices ON key = title_id
),
$one_percent, $filled,
tests AS (
    SELECT s.grp, key
    FROM shapes s JOIN entries e ON e.grp.slice_no = s.grp.slice_no AND e.grp != s.grp
),
$accepted
SELECT s.grp.bucket, s.grp.slice_no, n, m, k, count(t.key) AS negatives,
       count(a.key) AS false_positives
FROM shapes s
LEFT JOIN tests t ON t.grp = s.grp
LEFT JOIN accepted a ON a.grp = t.grp AND a.key = t.key
GROUP BY ALL
