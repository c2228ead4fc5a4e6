WITH $bucket_filters, $filled, $row_audit
SELECT key AS title_id, own AS bucket, grp AS filter_bucket FROM hits
