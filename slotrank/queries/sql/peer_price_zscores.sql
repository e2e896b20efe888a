SELECT is_train, session_id, timestamp, step, position, impression, price, star, rating,
    avg(price) OVER r AS r_price_mean, coalesce(stddev_samp(price) OVER r, 1) AS r_price_std,
    (price - r_price_mean) / nullif(r_price_std, 0) AS r_price_norm,
    avg(price) OVER s AS s_price_mean, coalesce(stddev_samp(price) OVER s, 1) AS s_price_std,
    (price - s_price_mean) / nullif(s_price_std, 0) AS s_price_norm
FROM (
    SELECT slots.*, coalesce(star, -1) AS star, coalesce(rating, -1) AS rating
    FROM slots LEFT JOIN segments ON item_id = impression
)
WINDOW r AS (PARTITION BY list_id, rating), s AS (PARTITION BY list_id, star)
