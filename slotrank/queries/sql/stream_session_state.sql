SELECT is_train, session_id, count(*) AS it_count, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
    arg_max(action_type, seq) AS last_action,
    arg_max(reference, seq) FILTER (on_item AND reference IS NOT NULL) AS last_item,
    coalesce(list(reference ORDER BY seq)
        FILTER (action_type = 'clickout item' AND reference IS NOT NULL AND seq = first_seq), []) AS clicked_items
FROM (
    SELECT *, min(seq) OVER (PARTITION BY is_train, session_id, action_type, reference) AS first_seq FROM action_log
)
GROUP BY is_train, session_id
