WITH $bucket_filters, $filled, $row_audit
SELECT * EXCLUDE (n) RENAME (grp AS bucket) FROM audited
