SELECT is_train, session_id, timestamp, step, position, impression, price,
    coalesce(mean_cost, -1) AS couted_price_mean,
    if(mean_cost IS NULL, 0 * price, price / nullif(mean_cost, 0)) AS clickouted_price_diff
FROM slots LEFT JOIN session_habits USING (is_train, session_id)
