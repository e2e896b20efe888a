-- The terms that the statements in this folder share. A term may use those above it.

-- term stored_actions: the rows of both logs, repeats included
SELECT 1 AS is_train, * FROM train_actions
UNION ALL
SELECT 0 AS is_train, * FROM test_actions

-- term action_log: each action once, with its target mark and its place in the session
SELECT *,
    action_type IN ('clickout item', 'interaction item image', 'interaction item info',
        'interaction item rating', 'interaction item deals', 'search for item') AS on_item,
    row_number() OVER (PARTITION BY is_train, session_id ORDER BY timestamp, step) AS seq,
    (action_type = 'clickout item' AND CASE WHEN is_train = 0 THEN reference IS NULL ELSE
        row_number() OVER (PARTITION BY is_train, session_id, action_type ORDER BY timestamp DESC, step DESC) = 1
    END)::INT AS is_y
FROM (SELECT DISTINCT * FROM stored_actions)

-- term surrounded: each action with its neighbours in the session
SELECT a.*,
    back1.action_type AS previous_action, back1.reference AS previous_reference, back1.on_item AS previous_on_item,
    a.timestamp - back1.timestamp AS gap_before, ahead.timestamp - a.timestamp AS gap_after,
    back2.reference AS last_last_reference,
    touch.reference AS last_reference, a.timestamp - touch.timestamp AS gap_to_last_item
FROM action_log a
LEFT JOIN action_log back1 ON (back1.is_train, back1.session_id, back1.seq) = (a.is_train, a.session_id, a.seq - 1)
LEFT JOIN action_log back2 ON (back2.is_train, back2.session_id, back2.seq) = (a.is_train, a.session_id, a.seq - 2)
LEFT JOIN action_log ahead ON (ahead.is_train, ahead.session_id, ahead.seq) = (a.is_train, a.session_id, a.seq + 1)
ASOF LEFT JOIN (SELECT * FROM action_log WHERE on_item) touch
    ON touch.is_train = a.is_train AND touch.session_id = a.session_id AND a.seq > touch.seq

-- term item_actions: the non-target actions on a named item
SELECT *, reference AS item_id FROM surrounded WHERE is_y = 0 AND on_item AND reference IS NOT NULL

-- term clicks: the non-target clickouts on a named item
SELECT * FROM item_actions WHERE action_type = 'clickout item'

-- term shown: the slots of every list
SELECT * EXCLUDE (piece),
    CASE WHEN regexp_full_match(piece, '[0-9]{1,9}') THEN TRY_CAST(piece AS INT) END AS price,
    coalesce(impression = reference, false)::INT AS clicked,
    struct_pack(is_train, session_id, timestamp, step) AS list_id
FROM (
    SELECT *, string_split(impressions, '|')[position + 1] AS impression,
        string_split(prices, '|')[position + 1] AS piece
    FROM (
        SELECT *, len(string_split(impressions, '|'))::INT AS n_imps, unnest(range(n_imps))::INT AS position
        FROM surrounded WHERE impressions <> ''
    )
)

-- term slots: the slots of the targets
SELECT * FROM shown WHERE is_y = 1

-- term popular_slots: the targets' slots with their item's clicks
SELECT *, (SELECT count(*) FROM clicks c WHERE c.item_id = s.impression) AS n_clicks FROM slots s

-- term city_slots: the targets' slots with their item's share of the city's clicks
SELECT *, n_city_clicks / greatest(1, (SELECT count(*) FROM clicks c WHERE c.city = counted.city)) AS ctrbycity
FROM (
    SELECT *, (SELECT count(*) FROM clicks c WHERE c.city = s.city AND c.item_id = s.impression) AS n_city_clicks
    FROM slots s
) counted

-- term session_habits: where in their lists a session's clicks were, and what they cost
SELECT is_train, session_id, min(place) AS low, max(place) AS high, avg(place) AS mean_place, avg(cost) AS mean_cost
FROM (
    SELECT is_train, session_id, coalesce(position + 1, 1) AS place, if(position IS NULL, 0, price) AS cost
    FROM clicks
    LEFT JOIN (SELECT * FROM shown WHERE clicked = 1 QUALIFY position = min(position) OVER (PARTITION BY list_id))
        USING (is_train, session_id, timestamp, step)
)
GROUP BY ALL

-- term dropouts: the share of an item's sessions that looked without clicking
SELECT item_id,
    avg((NOT did_click)::INT) FILTER (saw_image OR did_click) AS dropout_rate,
    avg((NOT did_click)::INT) AS all_dropout_rate
FROM (
    SELECT is_train, session_id, item_id, bool_or(action_type = 'clickout item') AS did_click,
        bool_or(action_type = 'interaction item image') AS saw_image
    FROM item_actions GROUP BY ALL
)
GROUP BY ALL

-- term baskets: each session's clicked items
SELECT is_train, session_id, item_id, min(seq) AS first_click FROM clicks GROUP BY ALL

-- term edges: the co-click graph in both directions
SELECT a.item_id, b.item_id AS other_id, count(*) AS n_sessions
FROM baskets a JOIN baskets b USING (is_train, session_id)
WHERE a.item_id <> b.item_id
GROUP BY ALL

-- term transitions: clicks by the item touched in the action just before
SELECT item_id, previous_reference AS prev_item_id, count(*) AS n,
    sum(count(*)) OVER (PARTITION BY item_id) AS arrivals
FROM clicks WHERE previous_on_item AND previous_reference IS NOT NULL
GROUP BY item_id, previous_reference

-- term catalogued: the distinct items of the catalogue
SELECT DISTINCT item_id FROM item_metadata

-- term tag_entries: how often each tag stands in each item's rows
SELECT item_id, tag, count(*) AS occurrences
FROM (SELECT item_id, unnest(string_split(properties, '|')) AS tag FROM item_metadata)
WHERE tag <> ''
GROUP BY ALL

-- term tag_sets: each item's sorted tags
SELECT item_id, coalesce(list(tag ORDER BY tag) FILTER (tag IS NOT NULL), []) AS tags
FROM catalogued LEFT JOIN tag_entries USING (item_id)
GROUP BY ALL

-- term segments: each item's star and rating levels
SELECT item_id,
    coalesce(list_max([n FOR n IN [1, 2, 3, 4, 5] IF list_contains(tags, n || ' Star')]), -1) AS star,
    [n FOR n IN [6, 7, 8, 9] IF list_contains(tags,
        ['Satisfactory Rating', 'Good Rating', 'Very Good Rating', 'Excellent Rating'][n - 5])] AS levels,
    coalesce(list_sum(levels) / (list_max(levels) - list_min(levels) + 1), -1) AS rating
FROM tag_sets

-- term judged_lines: each delivered line with its fields f and its verdict
SELECT line_id, file_name, line_text, f,
    CASE
        WHEN heading IS NULL THEN 'unknown_file'
        WHEN line_text = heading THEN 'header'
        WHEN array_to_string(pieces, '') IS DISTINCT FROM line_text || ','
            OR len(f) <> len(string_split(heading, ',')) THEN 'shape'
        WHEN len([i FOR i IN required IF f[i] IS NULL]) > 0 THEN 'missing'
        WHEN len(f) > 2 AND NOT (regexp_full_match(f[3], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,9}'))
            THEN 'number'
        ELSE 'good'
    END AS verdict
FROM (
    SELECT *,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),') AS pieces,
        [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), p[1:-2]), '') FOR p IN pieces] AS f,
        CASE
            WHEN file_name IN ('train.csv', 'test.csv') THEN 'user_id,session_id,timestamp,step,action_type,'
                || 'reference,platform,city,device,current_filters,impressions,prices'
            WHEN file_name = 'item_metadata.csv' THEN 'item_id,properties'
            WHEN file_name = 'template.csv' THEN 'user_id,session_id,timestamp,step'
        END AS heading,
        CASE file_name WHEN 'item_metadata.csv' THEN [1] WHEN 'template.csv' THEN [1, 2, 3, 4]
            ELSE [1, 2, 3, 4, 5, 7, 8, 9] END AS required
    FROM raw_lines
)

-- term delivered_actions: the good lines of the two action files
SELECT line_id, (file_name = 'train.csv')::INT AS is_train, f[2] AS session_id, TRY_CAST(f[3] AS BIGINT) AS timestamp,
    TRY_CAST(f[4] AS INT) AS step, f[1] AS user_id, f[5] AS action_type, f[6] AS reference, f[7] AS platform,
    f[8] AS city, f[9] AS device, f[10] AS current_filters, f[11] AS impressions, f[12] AS prices
FROM judged_lines WHERE verdict = 'good' AND file_name IN ('train.csv', 'test.csv')

-- term delivered_items: the good lines of the catalogue file
SELECT line_id, f[1] AS item_id, f[2] AS properties,
    [t FOR t IN string_split(coalesce(f[2], ''), '|') IF t <> ''] AS tags
FROM judged_lines WHERE verdict = 'good' AND file_name = 'item_metadata.csv'
