WITH lists AS (
    SELECT session_id, timestamp, step,
        string_agg(impression, ' ' ORDER BY if(impression = last_reference, 0, 1), position) AS item_recommendations
    FROM slots WHERE is_train = 0 GROUP BY ALL
)
SELECT session_id, timestamp, step, user_id, last_reference, item_recommendations
FROM surrounded LEFT JOIN lists USING (session_id, timestamp, step)
WHERE is_train = 0 AND is_y = 1
