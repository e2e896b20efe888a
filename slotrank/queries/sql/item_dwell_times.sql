SELECT item_id, avg(gap_after) AS next_elapsed_time,
    avg(gap_after) FILTER (action_type = 'clickout item') AS next_elapsed_time_byco
FROM item_actions WHERE gap_after IS NOT NULL GROUP BY ALL
