WITH $dump
SELECT * FROM dump
