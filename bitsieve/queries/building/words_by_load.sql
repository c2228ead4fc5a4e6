WITH $rated,
entries AS (SELECT {'loaded_on': loaded_on, 'bucket': bucket} AS grp, title_id AS key FROM rated),
wanted AS (
    SELECT DISTINCT grp, count(*) OVER (PARTITION BY grp.bucket) AS n, 'murmur3' AS scheme,
           0.01 AS p
    FROM entries
),
$sized, $filled, $words
SELECT grp.loaded_on, grp.bucket, word_idx, m, k, word FROM words JOIN shapes USING (grp)
