WITH visits AS (
    SELECT DISTINCT event_type, ts::DATE AS event_date, user_id::VARCHAR AS key
    FROM events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
),
days AS MATERIALIZED (
    SELECT *, row_number() OVER () AS grp FROM (SELECT DISTINCT event_type, event_date FROM visits)
),
entries AS (
    SELECT grp, key FROM days d JOIN visits v USING (event_type) WHERE v.event_date < d.event_date
),
wanted AS (
    SELECT grp, n, 'murmur3' AS scheme, 0.01 AS p
    FROM days JOIN (
        SELECT event_type, count(DISTINCT key) AS n FROM visits GROUP BY ALL
    ) USING (event_type)
),
$sized, $filled,
tests AS (SELECT * FROM visits JOIN days USING (event_type, event_date)),
$accepted
SELECT event_type, event_date, count(*) AS users, count(a.key) AS maybe_returning,
       count(e.key) AS truly_returning
FROM tests t
LEFT JOIN accepted a ON a.grp = t.grp AND a.key = t.key
LEFT JOIN (SELECT DISTINCT * FROM entries) e ON e.grp = t.grp AND e.key = t.key
GROUP BY ALL
