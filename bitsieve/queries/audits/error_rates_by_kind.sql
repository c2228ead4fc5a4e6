WITH entries AS (
    SELECT kind AS grp, title_name AS key
    FROM title_catalog
    WHERE grp IS NOT NULL AND key IS NOT NULL
),
wanted AS (SELECT grp, count(*) AS n, 'murmur2' AS scheme, 0.4 AS p FROM entries GROUP BY grp),
$sized, $filled, $row_audit,
members AS (SELECT grp, count(*) AS found FROM hits SEMI JOIN entries USING (grp, key) GROUP BY grp)
SELECT grp AS kind, n, m, k, negatives, false_positives, coalesce(found, 0) AS real_members, fp_rate
FROM audited LEFT JOIN members USING (grp)
