WITH shapes AS (
    SELECT scheme AS grp, scheme, 1000 AS m, 7 AS k
    FROM (VALUES ('murmur2'), ('murmur3')) AS s(scheme)
),
entries AS (SELECT grp, title_id AS key FROM shapes, title_catalog),
$filled,
cells AS (
    SELECT grp, i, count(key) AS found, count(DISTINCT hash) AS hashes,
           (SELECT nullif(count(*), 0) / 1000 FROM title_catalog) AS expected
    FROM shapes CROSS JOIN range(1, 8) AS steps(i) CROSS JOIN range(1000) AS places(pos)
    LEFT JOIN placed USING (grp, i, pos)
    GROUP BY grp, i, pos
)
SELECT grp AS scheme, i::INT AS i, sum(found)::BIGINT AS ids,
       sum(hashes)::BIGINT AS distinct_hashes,
       max(found) AS fullest_cell, sum(pow(found - expected, 2) / expected) AS chi_square
FROM cells
GROUP BY grp, i
