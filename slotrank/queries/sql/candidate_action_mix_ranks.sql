WITH mixes AS (
    SELECT impression,
        avg(if(action_type = 'clickout item', 1, 0)) AS co_at_rate,
        avg(if(action_type = 'interaction item deals', 1, 0)) AS iid_at_rate,
        avg(if(action_type = 'interaction item image', 1, 0)) AS iii_at_rate,
        avg(if(action_type = 'interaction item info', 1, 0)) AS iif_at_rate,
        avg(if(action_type = 'interaction item rating', 1, 0)) AS iir_at_rate,
        avg(if(action_type = 'search for item', 1, 0)) AS sfi_at_rate
    FROM (SELECT DISTINCT impression FROM slots) LEFT JOIN item_actions ON item_id = impression
    GROUP BY ALL
)
SELECT is_train, session_id, timestamp, step, position, impression,
    co_at_rate, iid_at_rate, iii_at_rate, iif_at_rate, iir_at_rate, sfi_at_rate,
    rank() OVER (PARTITION BY list_id ORDER BY co_at_rate DESC)
        + (count(*) OVER (PARTITION BY list_id, co_at_rate) - 1) / 2 AS co_at_rate_rank,
    rank() OVER (PARTITION BY list_id ORDER BY iid_at_rate DESC)
        + (count(*) OVER (PARTITION BY list_id, iid_at_rate) - 1) / 2 AS iid_at_rate_rank,
    rank() OVER (PARTITION BY list_id ORDER BY iii_at_rate DESC)
        + (count(*) OVER (PARTITION BY list_id, iii_at_rate) - 1) / 2 AS iii_at_rate_rank,
    rank() OVER (PARTITION BY list_id ORDER BY iif_at_rate DESC)
        + (count(*) OVER (PARTITION BY list_id, iif_at_rate) - 1) / 2 AS iif_at_rate_rank,
    rank() OVER (PARTITION BY list_id ORDER BY iir_at_rate DESC)
        + (count(*) OVER (PARTITION BY list_id, iir_at_rate) - 1) / 2 AS iir_at_rate_rank,
    rank() OVER (PARTITION BY list_id ORDER BY sfi_at_rate DESC)
        + (count(*) OVER (PARTITION BY list_id, sfi_at_rate) - 1) / 2 AS sfi_at_rate_rank
FROM slots JOIN mixes USING (impression)
