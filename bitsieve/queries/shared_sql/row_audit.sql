-- Every filter tested on the entries of all other groups.
tests AS (SELECT grp, key FROM shapes, (SELECT DISTINCT key FROM entries)),
$accepted,
hits AS (
    SELECT key, e.grp AS own, a.grp FROM entries e JOIN accepted a USING (key) WHERE a.grp != e.grp
),
audited AS (
    SELECT grp, n, m, k, total - n AS negatives,
           count(key) AS false_positives, false_positives / nullif(negatives, 0) AS fp_rate
    FROM shapes LEFT JOIN hits USING (grp), (SELECT count(*) AS total FROM entries)
    GROUP BY grp, n, m, k, total
)
