-- From entries (grp, key) and shapes to each filter's set bits, and their checksums.
placed AS MATERIALIZED (
    WITH RECURSIVE pairs AS (SELECT DISTINCT grp, key FROM entries), $positions
),
bits AS (SELECT DISTINCT grp, pos FROM placed),
fills AS (
    SELECT grp, count(pos) AS set_bits, coalesce(sum(pos), 0)::BIGINT AS position_sum
    FROM shapes LEFT JOIN bits USING (grp)
    GROUP BY grp
)
