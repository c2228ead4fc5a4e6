WITH $bucket_filters
SELECT title_id, bucket, m, k FROM rated JOIN shapes ON grp = bucket
