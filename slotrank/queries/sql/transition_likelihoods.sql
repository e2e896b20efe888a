SELECT item_id, prev_item_id, n, n / arrivals AS likelihood, arrivals / n_items AS prior, n / n_items AS posterior
FROM (SELECT *, (SELECT count(DISTINCT item_id) FROM transitions) AS n_items FROM transitions)
