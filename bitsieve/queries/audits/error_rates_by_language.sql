WITH entries AS (
    SELECT lang AS grp, text AS key FROM documents WHERE grp IS NOT NULL AND key IS NOT NULL
),
$one_percent, $filled, $row_audit
SELECT grp AS lang, n, m, k, set_bits, negatives, false_positives, fp_rate
FROM audited JOIN fills USING (grp)
