SELECT is_train, session_id, timestamp, step, position, impression, n_clicks AS score,
    (rank() OVER (PARTITION BY list_id ORDER BY n_clicks ASC)
        + (count(*) OVER (PARTITION BY list_id, n_clicks) - 1) / 2) / (n_imps * (n_imps + 1) / 2) AS rank_weight
FROM popular_slots
