WITH $rated,
members AS (SELECT DISTINCT bucket, title_id AS key FROM rated),
first_shapes AS (
    WITH entries AS (SELECT bucket AS grp, key FROM members), $one_percent FROM shapes
),
shapes AS (
    WITH RECURSIVE grown(bucket, rounds, n, m, k) AS (
        SELECT grp, 1, n, m, k FROM first_shapes
        UNION ALL
        SELECT bucket, rounds + 1, n, m + ceil(m / 50)::BIGINT, k FROM grown WHERE rounds < 20
    )
    SELECT 100 * bucket + rounds AS grp, *, 'murmur3' AS scheme FROM grown
),
entries AS (SELECT grp, key FROM members JOIN shapes USING (bucket)),
universe AS (SELECT DISTINCT key FROM members),
$filled, $set_audit
SELECT grp // 100 AS bucket, grp % 100 AS rounds, m, k, negatives, false_positives,
       100 * false_positives <= negatives AS met
FROM audited
WHERE met OR rounds = 20
QUALIFY rounds = min(rounds) OVER (PARTITION BY bucket)
