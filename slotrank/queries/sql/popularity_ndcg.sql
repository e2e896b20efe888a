WITH holdout AS (
    SELECT *, min(position) FILTER (clicked = 1) OVER w AS click_position,
        max(n_clicks) FILTER (clicked = 1) OVER w AS click_score
    FROM popular_slots WHERE is_train = 1 AND timestamp >= 1541408400 WINDOW w AS (PARTITION BY list_id)
), lists AS (
    SELECT list_id, count(*) FILTER (n_clicks > click_score) AS h, count(*) FILTER (n_clicks = click_score) AS t,
        count(*) FILTER (n_clicks = click_score AND position < click_position) AS b
    FROM holdout GROUP BY ALL
), gains AS (
    SELECT k, least(t, k - h) AS m,
        if(b = 0 AND m > 0, list_sum([1 / log2(h + i + 2) FOR i IN range(m)])
            / list_sum([1 / log2(i + 2) FOR i IN range(m)]), 0) AS by_block,
        if(t > 0 AND h + b < k, 1 / log2(h + b + 2), 0) AS by_position
    FROM (SELECT *, unnest([1, 3, 5]) AS k FROM lists)
)
SELECT k, count(m) AS n_lists, avg(by_block) AS ndcg, avg(by_position) AS ndcg_by_position
FROM (SELECT unnest([1, 3, 5]) AS k) LEFT JOIN gains USING (k)
GROUP BY ALL
