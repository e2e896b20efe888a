SELECT is_train, session_id, timestamp, step, user_id, platform, city,
    (device = 'desktop')::INT AS desktop, (device = 'mobile')::INT AS mobile,
    if(current_filters LIKE '%Sort by Price%', 1, 0) AS cf_sbp,
    if(current_filters LIKE '%Sort By Distance%', 1, 0) AS cf_sbd,
    if(current_filters LIKE '%Sort By Rating%', 1, 0) AS cf_sbr,
    if(current_filters LIKE '%Focus on Distance%', 1, 0) AS cf_fod,
    if(current_filters LIKE '%Focus on Rating%', 1, 0) AS cf_fsr,
    if(current_filters LIKE '%Best Value%', 1, 0) AS cf_bev
FROM action_log WHERE is_y = 1
