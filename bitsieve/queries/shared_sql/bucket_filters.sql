$rated,
entries AS (SELECT bucket AS grp, title_id AS key FROM rated),
$one_percent
