SELECT DISTINCT is_train, session_id, timestamp, step, user_id, action_type, reference, platform, city, device,
    current_filters, impressions, prices, DATE '1970-01-01' + floor(timestamp / 86400)::INT AS event_date
FROM stored_actions
