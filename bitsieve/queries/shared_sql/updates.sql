-- rate_updates: the usable updates that rate. latest: each title's last usable update.
usable AS (
    SELECT *, CASE WHEN op = 'rate' THEN round(rating)::INT END AS bucket,
           make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
    FROM rating_updates
    WHERE title_id IS NOT NULL
        AND (op = 'withdraw' OR op = 'rate' AND rating >= 0.5 AND rating < 10.5)
),
rate_updates AS (SELECT * FROM usable WHERE op = 'rate'),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY changed_at DESC, update_id DESC) = 1
)
