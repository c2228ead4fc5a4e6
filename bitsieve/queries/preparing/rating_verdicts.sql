SELECT title_id, rating,
       CASE WHEN title_id IS NOT NULL AND rating >= 0.5 AND rating < 10.5
            THEN round(rating)::INT END AS bucket,
       CASE WHEN title_id IS NULL THEN 'no_id'
            WHEN rating IS NULL THEN 'no_rating'
            WHEN bucket IS NULL THEN 'out_of_range'
            ELSE 'ok' END AS verdict
FROM title_ratings
