SELECT is_train, session_id, timestamp, step, position, impression, n_clicks AS cocntall,
    avg(n_clicks) OVER w AS cocntall_mean, stddev_samp(n_clicks) OVER w AS cocntall_std,
    (n_clicks - cocntall_mean) / nullif(cocntall_std, 0) AS cocntall_norm
FROM popular_slots WINDOW w AS (PARTITION BY list_id)
