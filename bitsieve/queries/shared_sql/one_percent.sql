-- From entries (grp, key) to the shapes of 1% murmur3 filters.
wanted AS (SELECT grp, count(*) AS n, 'murmur3' AS scheme, 0.01 AS p FROM entries GROUP BY grp),
$sized
