WITH $answered
SELECT lookup_id,
       CASE WHEN title_id IS NULL OR asked_bucket IS NULL OR asked_bucket NOT BETWEEN 1 AND 10
            THEN 'invalid'
            WHEN passed THEN 'forward'
            ELSE 'refuse' END AS route
FROM answered
