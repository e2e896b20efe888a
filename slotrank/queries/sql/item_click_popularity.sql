SELECT item_id, count(*) AS cocntall, count(*) / count(*) OVER () AS ctrbyitem,
    count(*) FILTER (seq = 1) AS nosearch_cnt
FROM clicks GROUP BY item_id
