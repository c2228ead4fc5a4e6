WITH $answered
SELECT lookup_id, a.title_id, asked_bucket, count(rating) AS matches, max(rating) AS best_rating
FROM answered a LEFT JOIN rated r ON r.title_id = a.title_id AND bucket = asked_bucket
WHERE passed
GROUP BY ALL
