WITH totals AS (
    SELECT coalesce(star, -1) AS star, coalesce(rating, -1) AS rating, count(*) AS total
    FROM clicks LEFT JOIN segments USING (item_id) GROUP BY 1, 2
), placed AS (
    SELECT s.*, coalesce(star, -1) AS star, coalesce(rating, -1) AS rating
    FROM popular_slots s LEFT JOIN segments ON item_id = impression
)
SELECT is_train, session_id, timestamp, step, position, impression,
    star, rating, coalesce(n_clicks / total, 0) AS ctrbyprops
FROM placed LEFT JOIN totals USING (star, rating)
