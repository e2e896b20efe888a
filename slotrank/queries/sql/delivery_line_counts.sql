SELECT if(verdict = 'unknown_file', NULL, file_name) AS file_name, count(*) FILTER (verdict = 'header') AS n_headers,
    count(*) FILTER (verdict = 'good') AS n_good, count(*) - n_headers - n_good AS n_bad
FROM judged_lines GROUP BY 1
