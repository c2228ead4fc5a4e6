-- Every filter tested on the distinct keys of universe (key) that are not its entries.
tests AS (SELECT grp, key FROM shapes, universe EXCEPT SELECT grp, key FROM entries),
$accepted,
audited AS (
    SELECT s.grp, n, m, k, count(t.key) AS negatives, count(a.key) AS false_positives,
           false_positives / nullif(negatives, 0) AS fp_rate
    FROM shapes s
    LEFT JOIN tests t ON t.grp = s.grp
    LEFT JOIN accepted a ON a.grp = t.grp AND a.key = t.key
    GROUP BY s.grp, n, m, k
)
