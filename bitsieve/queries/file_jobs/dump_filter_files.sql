WITH $dump, $file_filters_of_dump, $filled, $words,
used AS (SELECT grp, unnest(range(max(word_idx) + 1)) AS word_idx FROM words GROUP BY grp),
bodies AS (
    SELECT grp, count(*) AS used_words,
           string_agg(lpad(hex(coalesce(word, 0)), 16, '0'), '' ORDER BY word_idx) AS body
    FROM used LEFT JOIN words USING (grp, word_idx)
    GROUP BY grp
)
SELECT grp AS bucket, 'filter' || grp AS file_name, m, k,
       printf('%08x%08x%08x', m, k, coalesce(used_words, 0))
           || lower(coalesce(body, '')) AS file_hex
FROM shapes LEFT JOIN bodies USING (grp)
