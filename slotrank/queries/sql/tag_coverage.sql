SELECT tag, count(*) AS cnt, count(*) / n_items AS coverage, (5 * count(*) >= n_items)::INT AS is_common
FROM (SELECT tag, (SELECT count(*) FROM catalogued) AS n_items FROM tag_entries)
GROUP BY tag, n_items
