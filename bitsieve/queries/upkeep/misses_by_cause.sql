WITH $bucket_filters, $filled, $dump, $buckets,
tests AS (SELECT bucket AS grp, title_id AS key FROM dump),
$accepted,
marked AS (
    SELECT grp AS bucket, key,
           EXISTS (FROM accepted a WHERE a.grp = t.grp AND a.key = t.key) AS passed,
           EXISTS (FROM entries e WHERE e.grp = t.grp AND e.key = t.key) AS here,
           EXISTS (FROM entries e WHERE e.key = t.key) AS anywhere
    FROM tests t
)
SELECT bucket, count(key) AS line_count,
       count(key) FILTER (NOT passed AND NOT anywhere) AS missed_new,
       count(key) FILTER (NOT passed AND anywhere AND NOT here) AS missed_moved,
       count(key) FILTER (NOT passed AND here) AS missed_known,
       count(key) FILTER (passed AND NOT here) AS lucky
FROM buckets LEFT JOIN marked USING (bucket)
GROUP BY bucket
