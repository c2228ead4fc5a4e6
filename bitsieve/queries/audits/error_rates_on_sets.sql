WITH $dump,
entries AS (SELECT DISTINCT bucket AS grp, title_id AS key FROM dump),
universe AS (SELECT key FROM entries),
$one_percent, $filled, $set_audit
SELECT * RENAME (grp AS bucket, n AS members) FROM audited
