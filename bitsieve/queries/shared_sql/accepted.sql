-- The distinct rows of tests (grp, key) whose positions are all set.
probed AS MATERIALIZED (
    WITH RECURSIVE pairs AS (SELECT DISTINCT grp, key FROM tests WHERE key IS NOT NULL), $positions
),
accepted AS MATERIALIZED (
    SELECT grp, key FROM probed JOIN bits USING (grp, pos) GROUP BY grp, key, k HAVING count(*) = k
)
