WITH $stored,
grouped AS (
    SELECT site_id, bucket_no, count(*) AS inputs, count(DISTINCT (scheme, m, k)) = 1 AS alike,
           min(scheme) AS scheme, min(m) AS m, min(k) AS k, list(words) AS shards
    FROM stored
    WHERE sound
    GROUP BY site_id, bucket_no
)
SELECT site_id, bucket_no, inputs, if(alike, 'merged', 'mismatch') AS status,
       if(alike, scheme, NULL) AS scheme, if(alike, m, NULL) AS m, if(alike, k, NULL) AS k,
       if(alike, list_reduce(shards, lambda a, b: [pair[1] | pair[2] FOR pair IN list_zip(a, b)]),
           NULL) AS words
FROM grouped
