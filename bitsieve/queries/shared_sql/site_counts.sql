site_counts AS (
    SELECT site_id, bucket, last(n ORDER BY file_name, line_no)::BIGINT AS n, count(*) AS listed
    FROM (
        SELECT *, try_cast(split_part(line_text, chr(9), 1) AS INT) AS bucket,
               try_cast(split_part(line_text, chr(9), 2) AS INT) AS n
        FROM count_lines
        WHERE NOT ends_with(file_name, '_SUCCESS')
            AND regexp_matches(line_text, '^[0-9]+\t[0-9]+(\t|\z)')
    )
    WHERE bucket BETWEEN 1 AND 10 AND n IS NOT NULL
    GROUP BY ALL
)
