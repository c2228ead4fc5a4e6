WITH $rated, $updates,
entries AS (
    SELECT bucket AS grp, title_id AS key, '-infinity'::DATE AS since FROM rated
    UNION ALL
    SELECT bucket, title_id, arrival_date FROM rate_updates
),
wanted AS (
    SELECT bucket AS grp, count(*) AS n, 'murmur3' AS scheme, 0.01 AS p FROM rated GROUP BY bucket
),
$sized, $filled,
first_set AS (
    SELECT grp, pos, min(since) AS since FROM placed JOIN entries USING (grp, key) GROUP BY ALL
),
days AS (
    SELECT DISTINCT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date FROM rating_updates
)
SELECT grp AS bucket, arrival_date, count(*) FILTER (since = arrival_date) AS new_bits,
       count(*) AS set_bits,
       pow(set_bits / m, k) AS implied_rate, implied_rate > 0.02 AS rebuild_due
FROM shapes JOIN first_set USING (grp) JOIN days ON since <= arrival_date
GROUP BY grp, arrival_date, m, k
