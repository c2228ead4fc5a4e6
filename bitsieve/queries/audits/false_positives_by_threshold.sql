WITH $rated, $buckets,
entries AS (
    SELECT DISTINCT b.bucket AS grp, title_id AS key
    FROM rated r JOIN buckets b ON r.bucket >= b.bucket
),
wanted AS (
    SELECT bucket AS grp, (SELECT count(*) FROM rated) AS n, 'murmur3' AS scheme, 0.01 AS p
    FROM buckets
),
universe AS (SELECT DISTINCT title_id AS key FROM rated),
$sized, $filled, $set_audit
SELECT grp AS threshold, (SELECT count(*) FROM universe) - negatives AS members, set_bits,
       negatives, false_positives
FROM audited JOIN fills USING (grp)
