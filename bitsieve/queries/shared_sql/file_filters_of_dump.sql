entries AS (SELECT bucket AS grp, title_id AS key FROM dump),
$ten_counts,
wanted AS (SELECT *, 'murmur2' AS scheme, 0.4 AS p FROM ten_counts),
$sized
