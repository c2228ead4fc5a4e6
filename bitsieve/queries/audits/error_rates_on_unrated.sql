WITH $bucket_filters, $filled,
universe AS (SELECT title_id AS key FROM title_catalog ANTI JOIN rated USING (title_id)),
$set_audit
SELECT grp AS bucket, negatives, false_positives, fp_rate FROM audited
