SELECT item_id, other_id, n_sessions FROM edges WHERE item_id < other_id
