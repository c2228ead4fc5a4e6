-- Each lookup once, with whether the bucket filter that it asks accepts its id.
$bucket_filters, $filled, $lookups,
tests AS (SELECT asked_bucket AS grp, title_id AS key FROM lookups),
$accepted,
answered AS (
    SELECT l.*, a.key IS NOT NULL AS passed, e.key IS NOT NULL AS member
    FROM lookups l
    LEFT JOIN accepted a ON a.grp = asked_bucket AND a.key = title_id
    LEFT JOIN (SELECT DISTINCT * FROM entries) e ON e.grp = asked_bucket AND e.key = title_id
)
