SELECT device, position, count(*) AS n_shown, count(*) FILTER (clicked = 1) AS n_clicked, avg(clicked) AS click_rate
FROM shown WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY ALL
