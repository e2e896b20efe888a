SELECT is_train, session_id, count(*) AS it_count, (count(*) = 1)::INT AS is_zeroit,
    avg(gap_before) FILTER (gap_before > 0) AS step_elapsed_mean,
    count(*) FILTER (is_y = 0 AND action_type = 'clickout item') AS co_cnt,
    count(*) FILTER (is_y = 0 AND action_type = 'interaction item deals') AS iid_cnt,
    count(*) FILTER (is_y = 0 AND action_type = 'interaction item image') AS iii_cnt,
    count(*) FILTER (is_y = 0 AND action_type = 'interaction item info') AS iif_cnt,
    count(*) FILTER (is_y = 0 AND action_type = 'interaction item rating') AS iir_cnt,
    count(*) FILTER (is_y = 0 AND action_type = 'search for item') AS sfi_cnt,
    count(DISTINCT reference) FILTER (is_y = 0 AND on_item)
        / nullif(count(reference) FILTER (is_y = 0 AND on_item), 0) AS uniqueref_ratio
FROM surrounded GROUP BY is_train, session_id
