WITH spread AS (
    SELECT *, avg(price) OVER w AS price_mean, stddev_pop(price) OVER w AS price_std,
        (price - price_mean) / nullif(price_std, 0) AS price_norm
    FROM slots WINDOW w AS (PARTITION BY list_id)
)
SELECT is_train, session_id, timestamp, step, position, impression, price, price_mean, price_std, price_norm,
    CASE WHEN price_norm IS NOT NULL THEN rank() OVER (PARTITION BY list_id ORDER BY price DESC NULLS LAST)
        + (count(*) OVER (PARTITION BY list_id, price) - 1) / 2 END AS price_norm_rank
FROM spread
