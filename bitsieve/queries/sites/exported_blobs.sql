WITH $stored
SELECT filter_id, coalesce(top // 64 + 1, 0)::INT AS used_words,
       concat(printf('%08x%08x%08x', m, k, used_words),
              array_to_string([lower(lpad(hex(word), 16, '0')) FOR word IN words[1:used_words]],
                  '')) AS blob_hex
FROM stored
WHERE sound
