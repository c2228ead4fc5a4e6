WITH $files, $lookups,
shapes AS (SELECT site_id || file_name AS grp, scheme, m, k FROM files WHERE status = 'ok'),
bits AS (SELECT site_id || file_name AS grp, pos FROM file_bits),
tests AS (SELECT *, site_id || 'filter' || asked_bucket AS grp, title_id AS key FROM lookups),
$accepted
SELECT lookup_id,
       CASE WHEN t.key IS NULL OR t.grp IS NULL OR asked_bucket NOT BETWEEN 1 AND 10 THEN 'invalid'
            WHEN s.grp IS NULL THEN 'no_filter'
            WHEN a.grp IS NULL THEN 'no'
            ELSE 'maybe' END AS answer
FROM tests t
LEFT JOIN shapes s ON s.grp = t.grp
LEFT JOIN accepted a ON a.grp = t.grp AND a.key = t.key
