WITH faults AS (
    SELECT is_train, list_id, bool_or(price IS NULL) AS bad_price, count(DISTINCT impression) < count(*) AS twice,
        count(reference) > 0 AND max(clicked) = 0 AS not_listed
    FROM shown WHERE action_type = 'clickout item' GROUP BY ALL
), visits AS (
    SELECT is_train, session_id, count(DISTINCT step) < count(*) AS step_repeated,
        bool_and(action_type <> 'clickout item') AS no_clickout
    FROM action_log GROUP BY ALL
)
SELECT is_train,
    (SELECT count(*) FROM stored_actions s WHERE s.is_train = a.is_train) AS n_rows,
    count(*) AS n_actions,
    count(*) FILTER (NOT on_item AND action_type NOT IN
        ('search for destination', 'search for poi', 'filter selection', 'change of sort order')) AS n_unknown_type,
    count(*) FILTER (action_type = 'clickout item') AS n_clickouts,
    count(*) FILTER (action_type = 'clickout item' AND coalesce(impressions, '') = '') AS n_no_slots,
    (SELECT count(*) FROM faults f WHERE f.is_train = a.is_train AND bad_price) AS n_bad_price,
    (SELECT count(*) FROM faults f WHERE f.is_train = a.is_train AND twice) AS n_item_twice,
    (SELECT count(*) FROM faults f WHERE f.is_train = a.is_train AND not_listed) AS n_not_listed,
    count(DISTINCT session_id) AS n_sessions,
    (SELECT count(*) FROM visits v WHERE v.is_train = a.is_train AND step_repeated) AS n_step_repeated,
    (SELECT count(*) FROM visits v WHERE v.is_train = a.is_train AND no_clickout) AS n_no_clickout,
    (SELECT count(*) - count(DISTINCT session_id) FROM visits) AS n_in_both
FROM action_log a
GROUP BY is_train
