WITH origin AS (
    SELECT min(timestamp) FROM action_log WHERE action_type = 'clickout item'
), binned AS (
    SELECT item_id, (timestamp - (FROM origin)) // 86400 + 1 AS bin FROM clicks
)
SELECT is_train, session_id, timestamp, step, position, impression, tsh24,
    (SELECT count(*) FROM binned WHERE bin = tsh24 AND item_id = impression)
        / greatest(1, (SELECT count(*) FROM binned WHERE bin = tsh24)) AS ctrbytsh24
FROM (SELECT *, (timestamp - (FROM origin)) // 86400 + 1 AS tsh24 FROM slots)
