WITH $dump
SELECT * FROM parsed
