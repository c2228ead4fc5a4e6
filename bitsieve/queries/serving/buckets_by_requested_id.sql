WITH $bucket_filters, $filled,
requested AS (
    SELECT title_id AS key, count(DISTINCT lookup_id) AS lookups
    FROM title_lookups
    WHERE key IS NOT NULL
    GROUP BY key
),
tests AS (SELECT grp, key FROM shapes, requested),
$accepted
SELECT key AS title_id, lookups, coalesce(maybe, []) AS candidates,
       coalesce(surely, []) AS true_buckets
FROM requested
LEFT JOIN (SELECT key, list_sort(list(grp)) AS maybe FROM accepted GROUP BY key) USING (key)
LEFT JOIN (
    SELECT key, list_sort(list(DISTINCT grp)) AS surely FROM entries GROUP BY key
) USING (key)
