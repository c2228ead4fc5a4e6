WITH $dump,
entries AS (SELECT bucket AS grp, title_id AS key FROM dump),
$ten_counts,
wanted AS (SELECT *, 'murmur3' AS scheme, 0.01 AS p FROM ten_counts),
$sized, $filled, $row_audit
SELECT * RENAME (grp AS bucket) FROM audited
