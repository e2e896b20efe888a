SELECT is_train, session_id, timestamp, step,
    CASE WHEN is_train = 0 THEN 'test' WHEN timestamp < 1541408400 THEN 'fit' ELSE 'holdout' END AS split,
    count(*) AS n_candidates, count(*) FILTER (clicked = 1) AS n_clicked
FROM slots GROUP BY ALL
