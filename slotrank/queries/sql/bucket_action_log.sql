SELECT is_train, session_id, timestamp, step, action_type, reference, seq::INT AS seq, is_y,
    previous_action, last_reference, timestamp + gap_after AS next_timestamp
FROM surrounded
