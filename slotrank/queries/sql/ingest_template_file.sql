SELECT line_id, f[1] AS user_id, f[2] AS session_id, TRY_CAST(f[3] AS BIGINT) AS timestamp,
    TRY_CAST(f[4] AS INT) AS step
FROM judged_lines WHERE verdict = 'good' AND file_name = 'template.csv'
