SELECT is_train, session_id, timestamp, step, city, platform, country_name,
    count(*) OVER (PARTITION BY city) / count(*) OVER () AS city_prob,
    count(*) OVER (PARTITION BY platform) / count(*) OVER () AS platform_prob,
    count(*) OVER (PARTITION BY country_name) / count(*) OVER () AS country_name_prob
FROM (
    SELECT *,
        regexp_replace(string_split(city, ',')[-1], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS country_name
    FROM action_log
)
QUALIFY is_y = 1
