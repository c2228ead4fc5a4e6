WITH $stored,
small AS (
    SELECT filter_id, scheme, m, k, unnest(range(1, floor(sqrt(m))::BIGINT + 2)) AS low
    FROM stored WHERE sound
),
divisors AS (
    SELECT DISTINCT * EXCLUDE (low), unnest([least(low, m), m // low]) AS d
    FROM small WHERE m % low = 0
),
folded AS (
    SELECT DISTINCT v.*, pos % d AS pos FROM divisors v LEFT JOIN stored_bits USING (filter_id)
),
fills AS (
    SELECT filter_id, scheme, m, d, count(pos) AS set_bits,
           coalesce(sum(pos), 0)::BIGINT AS position_sum,
           if(m = 0, 0, pow(set_bits / d, k)) AS implied_rate
    FROM folded GROUP BY filter_id, scheme, m, k, d
)
SELECT filter_id, m, d AS new_m, set_bits, position_sum, implied_rate
FROM fills
WHERE d = m OR implied_rate <= if(scheme = 'murmur3', 0.01, 0.4) + 1e-12
QUALIFY d = min(d) OVER (PARTITION BY filter_id)
