WITH entries AS (SELECT loaded_on AS grp, title_id AS key FROM title_ratings WHERE key IS NOT NULL),
$one_percent, $filled,
tests AS (SELECT grp, key FROM shapes, (SELECT DISTINCT title_id AS key FROM title_lookups)),
$accepted
SELECT s.grp AS loaded_on, n, m, k, count(t.key) AS probes, count(a.key) AS shard_reads,
       count(e.key) AS needed_reads, (probes - shard_reads) / nullif(probes, 0) AS skipped_share
FROM shapes s
LEFT JOIN tests t ON t.grp = s.grp
LEFT JOIN accepted a ON a.grp = t.grp AND a.key = t.key
LEFT JOIN (SELECT DISTINCT * FROM entries) e ON e.grp = t.grp AND e.key = t.key
GROUP BY s.grp, n, m, k
