SELECT city, rank() OVER (ORDER BY min(place)) - 1 AS city_id,
    regexp_replace(string_split(city, ',')[-1], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS country_name
FROM (SELECT city, row_number() OVER (ORDER BY is_train DESC, timestamp, session_id, step) AS place FROM action_log)
GROUP BY city
