SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY n_sessions DESC, other_id))::INT AS place,
    other_id, n_sessions
FROM edges QUALIFY place <= 10
