WITH $stored
SELECT site_id, bucket_no, scheme, m, k, count(DISTINCT filter_id) AS inputs,
       count(DISTINCT pos) AS set_bits, coalesce(sum(DISTINCT pos), 0)::BIGINT AS position_sum
FROM stored LEFT JOIN all_bits USING (filter_id)
WHERE sound
GROUP BY ALL
