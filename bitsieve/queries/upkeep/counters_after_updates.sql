WITH $rated, $updates, $merged,
entries AS (SELECT bucket AS grp, title_id AS key FROM merged),
wanted AS (
    SELECT bucket AS grp, count(*) AS n, 'murmur3' AS scheme, 0.01 AS p FROM rated GROUP BY bucket
),
$sized, $filled
SELECT grp AS bucket, pos, count(*) AS counter FROM placed GROUP BY ALL
