WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY if(impression = last_reference, 0, 1), position) AS place
    FROM slots WHERE is_train = 1
), lists AS (
    SELECT device, list_id, max(1 / place) FILTER (clicked = 1) AS lifted,
        max(1 / (position + 1)) FILTER (clicked = 1) AS displayed
    FROM ranked GROUP BY ALL
)
SELECT device, count(*) AS n_lists, count(*) - count(lifted) AS n_no_click, avg(coalesce(lifted, 1)) AS mrr,
    avg(coalesce(lifted, 0)) AS mrr_strict, avg(coalesce(displayed, 1)) AS display_mrr
FROM lists GROUP BY ALL
