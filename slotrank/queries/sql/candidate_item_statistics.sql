SELECT is_train, session_id, timestamp, step, position, impression,
    (SELECT avg(1 / (o.position + 1)) FROM shown o WHERE o.impression = s.impression) AS impsocre,
    n_clicks / greatest(1, (SELECT count(DISTINCT item_id) FROM clicks)) AS ctrbyitem,
    (SELECT count(*) FROM clicks c WHERE c.item_id = s.impression AND c.seq = 1) AS nosearch_cnt,
    (SELECT avg(a.gap_after) FROM item_actions a WHERE a.item_id = s.impression) AS next_elapsed_time,
    dropout_rate
FROM popular_slots s LEFT JOIN dropouts d ON d.item_id = s.impression
