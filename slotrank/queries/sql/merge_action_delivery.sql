WITH former AS (
    SELECT is_train, session_id, timestamp, step, user_id, action_type, reference, platform, city, device,
        current_filters, impressions, prices
    FROM action_log
), differing AS (
    SELECT * EXCLUDE (line_id) FROM delivered_actions
    QUALIFY line_id = max(line_id) OVER (PARTITION BY is_train, session_id, timestamp, step)
    EXCEPT
    SELECT * FROM former
), merged AS (
    SELECT *, 'kept' AS status FROM former ANTI JOIN differing USING (is_train, session_id, timestamp, step)
    UNION ALL
    SELECT *, 'updated' FROM differing SEMI JOIN former USING (is_train, session_id, timestamp, step)
    UNION ALL
    SELECT *, 'inserted' FROM differing ANTI JOIN former USING (is_train, session_id, timestamp, step)
)
SELECT *, (action_type = 'clickout item' AND if(is_train = 0, reference IS NULL,
    row_number() OVER (PARTITION BY is_train, session_id, action_type ORDER BY timestamp DESC, step DESC) = 1
))::INT AS is_y
FROM merged
