SELECT is_train, session_id, item_id, cnt,
    count(*) FILTER (action_type = 'clickout item') / cnt AS clickout_share,
    count(*) FILTER (action_type = 'interaction item deals') / cnt AS deals_share,
    count(*) FILTER (action_type = 'interaction item image') / cnt AS image_share,
    count(*) FILTER (action_type = 'interaction item info') / cnt AS info_share,
    count(*) FILTER (action_type = 'interaction item rating') / cnt AS rating_share,
    count(*) FILTER (action_type = 'search for item') / cnt AS search_share
FROM (SELECT *, count(*) OVER (PARTITION BY is_train, session_id) AS cnt FROM item_actions)
GROUP BY is_train, session_id, item_id, cnt
