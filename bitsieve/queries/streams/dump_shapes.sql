WITH $dump,
entries AS (SELECT bucket AS grp, title_id AS key FROM dump),
$one_percent
SELECT grp AS bucket, n, m, k FROM shapes
