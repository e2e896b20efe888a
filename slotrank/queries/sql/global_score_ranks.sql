SELECT session_id, timestamp, step, position, impression, ctrbycity AS score,
    rank() OVER (ORDER BY ctrbycity) + (count(*) OVER (PARTITION BY ctrbycity) - 1) // 2 AS score_rank
FROM city_slots WHERE is_train = 0
