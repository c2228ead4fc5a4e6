WITH $bucket_filters, $filled, $row_audit
SELECT grp AS bucket, m, k, negatives, false_positives FROM audited
