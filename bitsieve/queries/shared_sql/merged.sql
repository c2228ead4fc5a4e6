-- The rated rows after the latest updates.
merged AS (
    SELECT title_id, bucket FROM rated ANTI JOIN latest USING (title_id)
    UNION ALL
    SELECT title_id, bucket FROM latest WHERE op = 'rate'
)
