WITH entries AS (
    SELECT DISTINCT site_id AS grp, title_id AS key
    FROM title_lookups
    WHERE grp IS NOT NULL AND key IS NOT NULL
),
$one_percent, $filled
SELECT grp AS site_id, n, m, k, set_bits, position_sum FROM shapes JOIN fills USING (grp)
