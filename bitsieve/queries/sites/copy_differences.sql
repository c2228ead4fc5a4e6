WITH $stored,
lone_bits AS (
    SELECT site_id, bucket_no, shard_no, min(copy_no) AS side
    FROM stored_bits
    WHERE copy_no IN (1, 2)
    GROUP BY site_id, bucket_no, shard_no, pos
    HAVING count(*) = 1
),
extras AS (
    SELECT site_id, bucket_no, shard_no, count(*) FILTER (side = 1) AS lefts,
           count(*) FILTER (side = 2) AS rights
    FROM lone_bits
    GROUP BY ALL
)
SELECT site_id, bucket_no, shard_no,
       CASE WHEN b.filter_id IS NULL THEN 'left_only'
            WHEN a.filter_id IS NULL THEN 'right_only'
            WHEN NOT a.sound OR NOT b.sound THEN 'unsound'
            WHEN a.scheme != b.scheme OR a.m != b.m OR a.k != b.k THEN 'other_shape'
            WHEN lefts IS NOT NULL THEN 'other_bits'
            ELSE 'equal' END AS status,
       if(status IN ('other_bits', 'equal'), coalesce(lefts, 0), NULL) AS left_extra,
       if(status IN ('other_bits', 'equal'), coalesce(rights, 0), NULL) AS right_extra
FROM (FROM stored WHERE copy_no = 1) a
FULL JOIN (FROM stored WHERE copy_no = 2) b USING (site_id, bucket_no, shard_no)
LEFT JOIN extras USING (site_id, bucket_no, shard_no)
