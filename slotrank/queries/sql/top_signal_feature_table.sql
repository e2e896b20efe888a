SELECT is_train, session_id, timestamp, step, position, impression, clicked,
    position / n_imps AS pos_rate, gap_before AS elapsed_time,
    CASE WHEN bool_or(impression = last_reference) OVER w THEN gap_to_last_item END AS elapsed_time_between_is_last,
    (price - avg(price) OVER w) / nullif(stddev_pop(price) OVER w, 0) AS price_norm,
    if(mean_cost IS NULL, 0 * price, price / nullif(mean_cost, 0)) AS clickouted_price_diff
FROM slots LEFT JOIN session_habits USING (is_train, session_id)
WINDOW w AS (PARTITION BY list_id)
