WITH $dump
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'ok') AS valid_lines,
       count(*) FILTER (verdict = 'short_line') AS short_lines,
       count(*) FILTER (verdict = 'not_number') AS not_numbers,
       count(*) FILTER (verdict = 'out_of_range') AS out_of_range,
       min(line_no) FILTER (verdict != 'ok') AS first_bad_line,
       valid_lines = line_count AS passes,
       count(*) FILTER (verdict != 'ok' AND line_no > 1) = 0 AS passes_with_header
FROM parsed
GROUP BY file_name
