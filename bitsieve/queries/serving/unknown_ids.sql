WITH entries AS (SELECT 0 AS grp, title_id AS key FROM title_catalog),
$one_percent, $filled,
tests AS (
    SELECT 0 AS grp, title_id AS key, count(DISTINCT lookup_id) AS lookups,
           min(arrived_at) AS first_arrived
    FROM title_lookups ANTI JOIN title_catalog USING (title_id)
    WHERE title_id IS NOT NULL
    GROUP BY title_id
),
$accepted
SELECT t.key AS title_id, lookups, first_arrived, a.key IS NULL AS proved_by_filter
FROM tests t LEFT JOIN accepted a ON a.key = t.key
