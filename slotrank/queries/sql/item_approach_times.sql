SELECT item_id, avg(gap_before) AS ref_elapsed_mean,
    avg(gap_before) FILTER (action_type = 'clickout item') AS co_ref_elapsed_mean,
    avg(gap_before) FILTER (action_type = 'interaction item deals') AS iid_ref_elapsed_mean,
    avg(gap_before) FILTER (action_type = 'interaction item image') AS iii_ref_elapsed_mean,
    avg(gap_before) FILTER (action_type = 'interaction item info') AS iif_ref_elapsed_mean,
    avg(gap_before) FILTER (action_type = 'interaction item rating') AS iir_ref_elapsed_mean,
    avg(gap_before) FILTER (action_type = 'search for item') AS sfi_ref_elapsed_mean
FROM item_actions WHERE gap_before > 0 GROUP BY ALL
