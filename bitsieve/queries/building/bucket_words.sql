WITH $bucket_filters, $filled, $words
SELECT grp AS bucket, word_idx, m, k, coalesce(word, 0) AS word
FROM (SELECT *, unnest(range((m + 63) // 64)) AS word_idx FROM shapes)
LEFT JOIN words USING (grp, word_idx)
