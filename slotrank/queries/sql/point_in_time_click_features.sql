SELECT *, city_item_clicks / greatest(1, city_clicks) AS city_share
FROM (
    SELECT is_train, session_id, timestamp, step, position, impression,
        (SELECT count(*) FROM clicks c WHERE c.item_id = s.impression AND c.timestamp < s.timestamp) AS item_clicks,
        (SELECT count(*) FROM clicks c WHERE c.city = s.city AND c.timestamp < s.timestamp) AS city_clicks,
        (SELECT count(*) FROM clicks c WHERE c.item_id = s.impression AND c.city = s.city AND c.timestamp < s.timestamp)
            AS city_item_clicks
    FROM slots s
)
