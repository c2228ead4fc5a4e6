WITH $bucket_filters, $filled, $row_audit
SELECT a.grp AS bucket, b.grp AS filter_bucket, a.n AS probes, count(h.key) AS accepted,
       count(e.key) AS real_members, count(h.key) / a.n AS accept_rate
FROM shapes a
JOIN shapes b ON a.grp != b.grp
LEFT JOIN hits h ON h.own = a.grp AND h.grp = b.grp
LEFT JOIN (SELECT DISTINCT * FROM entries) e ON e.grp = h.grp AND e.key = h.key
GROUP BY a.grp, b.grp, a.n
