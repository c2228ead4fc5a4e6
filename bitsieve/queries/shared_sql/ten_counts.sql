-- The number of entries in each of the ten buckets.
$buckets,
ten_counts AS (
    SELECT bucket AS grp, count(key) AS n
    FROM buckets LEFT JOIN entries ON grp = bucket
    GROUP BY bucket
)
