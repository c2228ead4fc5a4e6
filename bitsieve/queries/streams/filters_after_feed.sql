WITH $rated, $updates,
entries AS (
    SELECT bucket AS grp, title_id AS key FROM rated UNION SELECT bucket, title_id FROM rate_updates
),
wanted AS (
    SELECT bucket AS grp, count(*) AS n, 'murmur3' AS scheme, 0.01 AS p FROM rated GROUP BY bucket
),
$sized, $filled
SELECT grp AS bucket, m, k, set_bits, position_sum FROM shapes JOIN fills USING (grp)
