SELECT is_train, session_id, timestamp, step, previous_action, gap_before AS elapsed_time,
    if(previous_action = 'change of sort order', 1, 0) AS lat_change_of_sort_order,
    if(previous_action = 'clickout item', 1, 0) AS lat_clickout_item,
    if(previous_action = 'filter selection', 1, 0) AS lat_filter_selection,
    if(previous_action = 'interaction item deals', 1, 0) AS lat_interaction_item_deals,
    if(previous_action = 'interaction item image', 1, 0) AS lat_interaction_item_image,
    if(previous_action = 'interaction item info', 1, 0) AS lat_interaction_item_info,
    if(previous_action = 'interaction item rating', 1, 0) AS lat_interaction_item_rating,
    if(previous_action = 'search for destination', 1, 0) AS lat_search_for_destination,
    if(previous_action = 'search for item', 1, 0) AS lat_search_for_item,
    if(previous_action = 'search for poi', 1, 0) AS lat_search_for_poi
FROM surrounded WHERE is_y = 1
