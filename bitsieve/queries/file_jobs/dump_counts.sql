WITH $dump
SELECT bucket, count(*) AS n FROM dump GROUP BY bucket
