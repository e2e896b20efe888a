SELECT is_train, session_id, timestamp, step, position, impression,
    last_reference, coalesce(n / arrivals, 0) AS bayes_li
FROM slots LEFT JOIN transitions ON item_id = impression AND prev_item_id = last_reference
