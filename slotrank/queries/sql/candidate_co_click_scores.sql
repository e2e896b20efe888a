WITH weights AS (
    SELECT is_train, session_id, impression, arg_min(n_sessions, first_click) AS sv2v_score
    FROM slots JOIN baskets b USING (is_train, session_id)
    JOIN edges e ON e.item_id = b.item_id AND e.other_id = impression
    GROUP BY ALL
)
SELECT is_train, session_id, timestamp, step, position, impression, sv2v_score,
    avg(sv2v_score) OVER w AS sv2v_score_mean, stddev_samp(sv2v_score) OVER w AS sv2v_score_std,
    sv2v_score - sv2v_score_mean / nullif(sv2v_score_std, 0) AS sv2v_score_norm
FROM slots LEFT JOIN weights USING (is_train, session_id, impression)
WINDOW w AS (PARTITION BY list_id)
