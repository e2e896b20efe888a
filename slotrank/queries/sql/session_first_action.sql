WITH openings AS (
    SELECT is_train, session_id, arg_max(action_type, seq) AS first_action
    FROM (FROM action_log WHERE is_y = 0 QUALIFY seq = min(seq) OVER (PARTITION BY is_train, session_id, city))
    GROUP BY ALL
)
SELECT is_train, session_id, first_action,
    if(first_action = 'clickout item', 1, 0) AS at_fa_coi,
    if(first_action = 'change of sort order', 1, 0) AS at_fa_coso,
    if(first_action = 'filter selection', 1, 0) AS at_fa_fis,
    if(first_action = 'interaction item deals', 1, 0) AS at_fa_iidea,
    if(first_action = 'interaction item image', 1, 0) AS at_fa_iii,
    if(first_action = 'interaction item info', 1, 0) AS at_fa_iiinfo,
    if(first_action = 'interaction item rating', 1, 0) AS at_fa_iirat,
    if(first_action = 'search for destination', 1, 0) AS at_fa_sfd,
    if(first_action = 'search for item', 1, 0) AS at_fa_sfi,
    if(first_action = 'search for poi', 1, 0) AS at_fa_sfp
FROM (SELECT DISTINCT is_train, session_id FROM action_log) LEFT JOIN openings USING (is_train, session_id)
