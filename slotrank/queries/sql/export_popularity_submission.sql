WITH lists AS (
    SELECT session_id, timestamp, step,
        string_agg(impression, ' ' ORDER BY n_clicks DESC, position) AS item_recommendations
    FROM popular_slots WHERE is_train = 0 GROUP BY ALL
), answers AS (
    SELECT user_id, session_id, step, item_recommendations
    FROM action_log LEFT JOIN lists USING (session_id, timestamp, step)
    WHERE is_train = 0 AND is_y = 1
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY user_id, session_id, step)
)
SELECT user_id, session_id, timestamp, step, item_recommendations
FROM submission_template LEFT JOIN answers USING (user_id, session_id, step)
