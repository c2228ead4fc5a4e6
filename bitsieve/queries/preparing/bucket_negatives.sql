WITH $bucket_filters, $ten_counts
SELECT grp AS bucket, n, (sum(n) OVER ())::BIGINT AS total, total - n AS negatives FROM ten_counts
