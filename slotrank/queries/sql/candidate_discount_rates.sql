SELECT is_train, session_id, timestamp, step, position, impression, price,
    avg(price) OVER (PARTITION BY impression) AS item_price_mean, price / nullif(item_price_mean, 0) AS discount_rate
FROM slots
