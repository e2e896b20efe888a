SELECT is_train, session_id, timestamp, step, position, impression, last_reference, last_last_reference,
    if(impression = last_reference, 1, 0) AS is_last, if(impression = last_last_reference, 1, 0) AS is_last_last,
    CASE WHEN list_contains(string_split(impressions, '|'), last_reference) THEN gap_to_last_item
    END AS elapsed_time_between_is_last,
    elapsed_time_between_is_last * (position / n_imps) AS etbil_x_pr
FROM slots
