WITH mentions AS (
    SELECT is_train, session_id, reference AS impression,
        count(*) / sum(count(*)) OVER (PARTITION BY is_train, session_id) AS ratio
    FROM action_log WHERE action_type <> 'clickout item' AND regexp_full_match(reference, '\pN+')
    GROUP BY is_train, session_id, reference
), dealings AS (
    SELECT is_train, session_id, item_id AS impression, list(DISTINCT action_type) AS kinds
    FROM item_actions GROUP BY ALL
)
SELECT is_train, session_id, timestamp, step, position, impression,
    if(list_contains(kinds, 'clickout item'), 1, 0) AS clickouted,
    if(list_contains(kinds, 'interaction item rating'), 1, 0) AS iired,
    if(list_contains(kinds, 'interaction item info'), 1, 0) AS iifed,
    if(list_contains(kinds, 'interaction item image'), 1, 0) AS iiied,
    if(list_contains(kinds, 'interaction item deals'), 1, 0) AS iided,
    if(list_contains(kinds, 'search for item'), 1, 0) AS sfied,
    coalesce(ratio, 0) AS precnt_ratio
FROM slots
LEFT JOIN dealings USING (is_train, session_id, impression)
LEFT JOIN mentions USING (is_train, session_id, impression)
