WITH $bucket_filters, $filled
SELECT key AS title_id, grp AS bucket, i, m, hash, pos FROM placed
