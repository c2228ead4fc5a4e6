-- parsed: every line with its verdict. dump: the valid lines.
fields AS (
    SELECT file_name, line_no,
           CASE WHEN contains(line_text, chr(9))
                THEN split_part(line_text, chr(9), 1) END AS title_id,
           trim(split_part(line_text, chr(9), 2), ' ') AS field,
           regexp_full_match(field,
               '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
           CASE WHEN is_number THEN try_cast(field AS DECIMAL(38, 18)) END AS number
    FROM rating_lines
),
parsed AS (
    SELECT file_name, line_no, title_id,
           CASE WHEN number >= 0.5 AND number < 10.5 THEN number END AS rating,
           CASE WHEN title_id IS NULL THEN 'short_line'
                WHEN NOT is_number THEN 'not_number'
                WHEN rating IS NULL THEN 'out_of_range'
                ELSE 'ok' END AS verdict
    FROM fields
),
dump AS (SELECT title_id, rating, round(rating)::INT AS bucket FROM parsed WHERE verdict = 'ok')
