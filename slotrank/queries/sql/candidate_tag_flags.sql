WITH vocabulary AS (
    SELECT tag FROM tag_entries GROUP BY tag HAVING 5 * count(*) >= (SELECT count(*) FROM catalogued)
    UNION
    SELECT unnest(['1 Star', '2 Star', '3 Star', '4 Star', '5 Star', 'Satisfactory Rating', 'Good Rating',
        'Very Good Rating', 'Excellent Rating', 'Business Centre', 'Business Hotel', 'Conference Rooms'])
)
SELECT is_train, session_id, timestamp, step, position, impression,
    [list_contains(own, t)::INT FOR t IN known] AS tag_flags, [t FOR t IN known IF list_contains(own, t)] AS tags
FROM (
    SELECT slots.*, coalesce(tags, []) AS own, (SELECT list(tag ORDER BY tag) FROM vocabulary) AS known
    FROM slots LEFT JOIN tag_sets ON item_id = impression
)
