WITH $rated,
entries AS (SELECT bucket AS grp, title_id AS key FROM rated),
$ten_counts,
wanted AS (
    SELECT {'setting_id': setting_id, 'bucket': grp} AS grp, n, scheme, p
    FROM ten_counts, filter_settings
    WHERE scheme IN ('murmur2', 'murmur3') AND p > 0 AND p < 1
),
$sized
SELECT grp.*, n, total, total - n AS negatives, m, k
FROM shapes, (SELECT count(*) AS total FROM rated)
