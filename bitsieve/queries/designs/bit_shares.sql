-- The common marginal gain is found by bisection on its logarithm.
WITH RECURSIVE $rated,
missed AS (
    SELECT asked_bucket AS bucket, count(DISTINCT lookup_id) AS misses
    FROM title_lookups l ANTI JOIN rated r ON r.title_id = l.title_id AND r.bucket = asked_bucket
    WHERE title_id IS NOT NULL
    GROUP BY ALL
),
demand AS MATERIALIZED (
    SELECT bucket, n, coalesce(misses, 0) AS misses, ln(missed.misses / n) AS gain
    FROM (SELECT bucket, count(*) AS n FROM rated GROUP BY bucket) LEFT JOIN missed USING (bucket)
),
search(budget, step, level) AS (
    SELECT unnest([125, 200, 1000]), 0, 0::DOUBLE
    UNION ALL
    SELECT budget, step + 1, level + pow(2, 50 - step)
           * sign(sum(n * greatest(1, (gain - level) / (ln(2) * ln(2)))) - budget / 100 * sum(n))
    FROM search, demand
    WHERE step < 110
    GROUP BY budget, step, level
)
SELECT budget, bucket, n, misses,
       n * if(max(misses) OVER () = 0, budget / 100,
           greatest(1, (gain - level) / (ln(2) * ln(2)))) AS bits,
       exp(-bits * ln(2) * ln(2) / n) AS target_rate
FROM search, demand
WHERE step = 110
