WITH $rated,
entries AS (SELECT bucket AS grp, title_id AS key FROM rated),
wanted AS (SELECT grp, count(*) AS n, 'murmur2' AS scheme, 0.4 AS p FROM entries GROUP BY grp),
$sized, $filled
SELECT key AS title_id, grp AS bucket, i, m, hash, pos FROM placed
