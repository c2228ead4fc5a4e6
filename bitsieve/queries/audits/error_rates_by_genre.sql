WITH entries AS (
    SELECT DISTINCT *
    FROM (SELECT unnest(genres) AS grp, title_id AS key FROM title_catalog)
    WHERE grp IS NOT NULL
),
universe AS (SELECT title_id AS key FROM title_catalog),
$one_percent, $filled, $set_audit
SELECT * RENAME (grp AS genre) FROM audited
