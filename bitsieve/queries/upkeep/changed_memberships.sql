WITH $rated, $dump,
entries AS (
    SELECT {'is_new': false, 'bucket': bucket} AS grp, title_id AS key FROM rated
    UNION ALL
    SELECT {'is_new': true, 'bucket': bucket}, title_id FROM dump
),
$one_percent, $filled,
tests AS (
    SELECT {'is_new': NOT e.grp.is_new, 'bucket': e.grp.bucket} AS grp, key FROM entries e
    EXCEPT
    SELECT grp, key FROM entries
),
$accepted
SELECT key AS title_id, grp.bucket, if(grp.is_new, 'removed', 'added') AS delta,
       key IN (SELECT title_id FROM rated INTERSECT SELECT title_id FROM dump) AS id_on_both_sides,
       NOT EXISTS (FROM accepted a WHERE a.grp = t.grp AND a.key = t.key) AS proved_by_filter
FROM tests t
