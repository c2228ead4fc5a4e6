WITH $answered
SELECT to_timestamp(floor(epoch_us(asked_at) / 3600000000) * 3600) AS hour_start, asked_bucket,
       count(*) AS lookups, count(*) FILTER (NOT member) AS negatives,
       count(*) FILTER (passed AND NOT member) AS false_positives,
       false_positives / nullif(negatives, 0) AS fp_rate
FROM answered
WHERE title_id IS NOT NULL AND asked_at IS NOT NULL AND asked_bucket IN (SELECT grp FROM shapes)
GROUP BY hour_start, asked_bucket
