SELECT session_id, timestamp, step, user_id,
    list(impression ORDER BY touched DESC NULLS LAST, n_city_clicks DESC, position) AS recommendations
FROM (
    SELECT *, (
        SELECT max(a.seq) FROM item_actions a
        WHERE a.is_train = 0 AND a.session_id = s.session_id AND a.item_id = s.impression AND a.seq < s.seq
    ) AS touched
    FROM city_slots s WHERE is_train = 0
)
GROUP BY ALL
