WITH latest AS (
    SELECT item_id, list_sort(list_distinct(arg_max(tags, line_id))) AS tags FROM delivered_items GROUP BY item_id
)
SELECT item_id, coalesce(latest.tags, former.tags) AS tags,
    CASE WHEN former.tags IS NULL THEN 'inserted' WHEN latest.tags <> former.tags THEN 'updated' ELSE 'kept'
    END AS status
FROM tag_sets former FULL JOIN latest USING (item_id)
