WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY baseline, list_id ORDER BY CASE baseline
        WHEN 'cheapest' THEN price WHEN 'popular' THEN -n_clicks
        WHEN 'last_item' THEN if(impression = last_reference, 0, 1) END NULLS LAST, position) AS place
    FROM (SELECT *, unnest(['display', 'cheapest', 'popular', 'last_item']) AS baseline FROM popular_slots)
    WHERE is_train = 1 AND timestamp >= 1541408400
), lists AS (
    SELECT baseline, list_id, max(1 / place) FILTER (clicked = 1) AS reciprocal FROM ranked GROUP BY ALL
)
SELECT baseline, count(list_id) AS n_lists, count(list_id) - count(reciprocal) AS n_no_click,
    avg(coalesce(reciprocal, 1)) FILTER (list_id IS NOT NULL) AS mrr,
    avg(coalesce(reciprocal, 0)) FILTER (list_id IS NOT NULL) AS mrr_strict
FROM (SELECT unnest(['display', 'cheapest', 'popular', 'last_item']) AS baseline) LEFT JOIN lists USING (baseline)
GROUP BY ALL
