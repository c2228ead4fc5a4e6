WITH usual AS (WITH $bucket_filters FROM shapes),
$rated,
shapes AS (
    SELECT 100 * u.grp + hashes AS grp, u.grp AS bucket, scheme, m, hashes::INT AS k
    FROM usual u, range(1, 11) AS counts(hashes)
),
entries AS (SELECT grp, title_id AS key FROM shapes JOIN rated USING (bucket)),
$filled,
tests AS (SELECT grp, title_id AS key FROM shapes s JOIN rated r ON r.bucket != s.bucket),
$accepted,
hits AS (SELECT grp, count(*) AS found FROM tests JOIN accepted USING (grp, key) GROUP BY grp)
SELECT bucket, k, m, set_bits, coalesce(found, 0) AS false_positives,
       row_number() OVER (PARTITION BY bucket ORDER BY false_positives, k) = 1 AS is_best
FROM shapes JOIN fills USING (grp) LEFT JOIN hits USING (grp)
