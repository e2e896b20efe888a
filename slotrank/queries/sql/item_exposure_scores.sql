SELECT impression AS item_id, count(*) AS n_shown, avg(1 / (position + 1)) AS impsocre FROM shown GROUP BY ALL
