WITH $answered,
waste AS (
    SELECT asked_bucket AS bucket, title_id, count(*) AS wasted
    FROM answered
    WHERE passed AND NOT member
    GROUP BY ALL
)
SELECT bucket, (row_number() OVER (PARTITION BY bucket ORDER BY wasted DESC,
    title_id))::INT AS place,
       title_id, wasted, wasted / sum(wasted) OVER (PARTITION BY bucket) AS wasted_share
FROM waste
QUALIFY place <= 20
