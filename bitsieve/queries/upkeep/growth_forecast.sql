WITH $rated, $updates,
span AS (
    SELECT coalesce(min(day), '2000-01-01') AS first_day, coalesce(max(day) - min(day), 0) AS last_x
    FROM (SELECT make_timestamp(epoch_us(arrived_at))::DATE AS day FROM rating_updates)
),
sightings AS (
    SELECT bucket, title_id, 0 AS since FROM rated
    UNION ALL
    SELECT bucket, title_id, arrival_date - first_day FROM rate_updates, span
),
curve AS (
    SELECT bucket, x, count(DISTINCT title_id) FILTER (since <= x) AS y
    FROM sightings, (SELECT unnest(range(last_x + 1)) AS x FROM span)
    GROUP BY ALL
)
SELECT bucket, max(y) AS current_ids, if(min(y) = max(y), 0, regr_slope(y, x)) AS ids_per_day,
       greatest(avg(y) + ids_per_day * (max(x) + 30 - avg(x)), current_ids) AS forecast_ids,
       -forecast_ids * ln(0.01) / (ln(2) * ln(2)) AS forecast_bits
FROM curve
GROUP BY bucket
