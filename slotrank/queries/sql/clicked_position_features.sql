SELECT is_train, session_id, timestamp, step, position, impression,
    coalesce(low, 1) AS co_pos_min, coalesce(high, 1) AS co_pos_max, coalesce(mean_place, 1) AS co_pos_mean,
    position + 1 - co_pos_min AS co_pos_min_diff, position + 1 - co_pos_mean AS co_pos_mean_diff,
    co_pos_max - position - 1 AS clickouted_pos_max_diff
FROM slots LEFT JOIN session_habits USING (is_train, session_id)
