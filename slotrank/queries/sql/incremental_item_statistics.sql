SELECT item_id, count(*) - count(position) AS cocntall, count(position) AS n_shown,
    coalesce(avg(1 / (position + 1)), 0) AS impsocre
FROM (SELECT impression AS item_id, position FROM shown UNION ALL SELECT item_id, NULL FROM clicks)
GROUP BY ALL
