WITH entries AS (
    SELECT make_timestamp(epoch_us(asked_at))::DATE + later::INT AS grp, title_id AS key
    FROM title_lookups, range(7) AS days(later)
    WHERE grp IS NOT NULL AND key IS NOT NULL
),
wanted AS (
    SELECT DISTINCT grp, (SELECT count(*) FROM title_catalog) AS n, 'murmur3' AS scheme, 0.01 AS p
    FROM entries
),
$sized, $filled
SELECT grp AS last_date, set_bits, position_sum FROM fills
