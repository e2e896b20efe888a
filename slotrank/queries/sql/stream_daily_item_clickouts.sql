SELECT DATE '1970-01-01' + floor(timestamp / 86400)::INT AS event_date, reference AS item_id,
    count(*) AS n_clickouts, max(timestamp) AS last_timestamp, coalesce(max(star), -1) AS star
FROM action_log LEFT JOIN segments ON segments.item_id = reference
WHERE action_type = 'clickout item' AND reference IS NOT NULL
GROUP BY 1, 2
