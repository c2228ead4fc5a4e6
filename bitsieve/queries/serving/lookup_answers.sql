WITH $answered
SELECT lookup_id, title_id, asked_bucket,
       if(title_id IS NULL OR asked_bucket IS NULL, NULL, passed) AS might_contain
FROM answered
