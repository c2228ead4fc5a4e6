WITH $dump, $file_filters_of_dump, $filled, $row_audit
SELECT grp AS bucket, n, m, k, false_positives FROM audited
