SELECT is_train, session_id, timestamp, step, city,
    (row_number() OVER w)::INT AS sub_step, first(timestamp) OVER w AS sub_start
FROM action_log
WINDOW w AS (PARTITION BY is_train, session_id, city ORDER BY seq)
