SELECT item_id, other_id, n_sessions FROM edges
