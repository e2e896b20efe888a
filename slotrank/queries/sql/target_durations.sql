SELECT is_train, session_id, timestamp, step,
    (timestamp - min(timestamp) OVER (PARTITION BY is_train, session_id)) % 86400 AS session_duration,
    (timestamp - min(timestamp) OVER (PARTITION BY is_train, session_id, city)) % 86400 AS step_duration
FROM action_log QUALIFY is_y = 1
