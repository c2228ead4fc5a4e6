rated AS (
    SELECT title_id, rating, loaded_on, round(rating)::INT AS bucket
    FROM title_ratings
    WHERE title_id IS NOT NULL AND rating >= 0.5 AND rating < 10.5
)
