WITH $rated,
entries AS (SELECT round(rating * 10)::INT AS grp, title_id AS key FROM rated),
$one_percent, $filled, $row_audit
SELECT * RENAME (grp AS tenths) FROM audited
