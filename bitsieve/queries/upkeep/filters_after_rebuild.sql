WITH $rated, $updates, $merged,
entries AS (SELECT bucket AS grp, title_id AS key FROM merged),
$ten_counts,
wanted AS (SELECT *, 'murmur3' AS scheme, 0.01 AS p FROM ten_counts),
$sized, $filled
SELECT grp AS bucket, (SELECT count(*) FROM rated r WHERE r.bucket = grp) AS n_before, n AS n_after,
       m, k, set_bits, position_sum
FROM shapes JOIN fills USING (grp)
