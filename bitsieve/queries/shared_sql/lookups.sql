lookups AS (SELECT DISTINCT * FROM title_lookups)
