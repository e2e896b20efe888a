WITH both_shares AS (
    SELECT *, (SELECT count(*) FROM clicks c WHERE c.platform = s.platform AND c.item_id = s.impression)
        / greatest(1, (SELECT count(*) FROM clicks c WHERE c.platform = s.platform)) AS ctrbyplatform
    FROM city_slots s
)
SELECT is_train, session_id, timestamp, step, position, impression,
    ctrbycity, rank() OVER (PARTITION BY list_id ORDER BY ctrbycity DESC)
        + (count(*) OVER (PARTITION BY list_id, ctrbycity) - 1) / 2 AS ctrbycity_rank,
    ctrbyplatform, rank() OVER (PARTITION BY list_id ORDER BY ctrbyplatform DESC)
        + (count(*) OVER (PARTITION BY list_id, ctrbyplatform) - 1) / 2 AS ctrbyplatform_rank
FROM both_shares
