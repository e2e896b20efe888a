SELECT is_train, session_id, timestamp, step, position, impression,
    price, n_imps, position + 1 AS pos, position / n_imps AS pos_rate, clicked
FROM slots
