-- stored: each stored filter with its soundness. stored_bits: the set bits of the sound ones.
all_bits AS (
    SELECT filter_id, 64 * (w - 1) + j AS pos
    FROM (
        SELECT filter_id, unnest(words) AS word, generate_subscripts(words, 1) AS w
        FROM stored_filters
    ),
         range(64) AS bit(j)
    WHERE (word >> j) & 1 = 1
),
stored AS (
    SELECT *, (scheme IN ('murmur2', 'murmur3')
               AND (m = 0 AND k = 0 OR m BETWEEN 1 AND 2147483647 AND k >= 1)
               AND len(words) = ceil(m / 64) AND list_count(words) = len(words)
               AND coalesce(top, -1) < m) IS TRUE AS sound
    FROM stored_filters
    LEFT JOIN (
        SELECT filter_id, max(pos) AS top, count(*) AS ones FROM all_bits GROUP BY ALL
    ) USING (filter_id)
),
stored_bits AS (SELECT * EXCLUDE (words) FROM stored JOIN all_bits USING (filter_id) WHERE sound)
