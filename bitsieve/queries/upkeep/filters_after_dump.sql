WITH $rated, $dump,
entries AS (
    SELECT bucket AS grp, title_id AS key, true AS old FROM rated
    UNION ALL
    SELECT bucket, title_id, false FROM dump
),
wanted AS (
    SELECT grp, if(bool_or(old), count(*) FILTER (old), count(*)) AS n, 'murmur3' AS scheme,
           0.01 AS p
    FROM entries
    GROUP BY grp
),
$sized, $filled,
earlier AS (
    SELECT grp, count(DISTINCT pos) FILTER (old) AS bits_before
    FROM placed JOIN entries USING (grp, key)
    GROUP BY grp
)
SELECT grp AS bucket, m, k, bits_before, set_bits, position_sum
FROM shapes JOIN earlier USING (grp) JOIN fills USING (grp)
