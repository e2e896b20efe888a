SELECT is_train, session_id, timestamp, step, user_id, action_type, reference, platform, city, device,
    current_filters, impressions, prices, seq::INT AS seq, is_y,
    if(is_train = 1, 't', '') || session_id AS tagged_session_id, make_timestamp(timestamp * 1000000) AS timestamp_dt
FROM action_log
