WITH $rated,
entries AS (
    SELECT {'scheme': scheme, 'bucket': bucket} AS grp, title_id AS key
    FROM rated, (VALUES ('murmur2'), ('murmur3')) AS schemes(scheme)
),
wanted AS (SELECT grp, count(*) AS n, grp.scheme AS scheme, 0.01 AS p FROM entries GROUP BY grp),
universe AS (SELECT title_id AS key FROM rated),
$sized, $filled, $set_audit
SELECT grp.scheme, grp.bucket, members, negatives, false_positives,
       pow(1 - exp(-k * members / m), k) AS theory_rate, pow(set_bits / m, k) AS implied_rate,
       (false_positives - negatives * implied_rate)
           / nullif(sqrt(negatives * implied_rate * (1 - implied_rate)), 0) AS z
FROM audited
JOIN fills USING (grp)
JOIN (SELECT grp, count(DISTINCT key) AS members FROM entries GROUP BY grp) USING (grp)
