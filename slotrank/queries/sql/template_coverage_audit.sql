SELECT user_id, session_id, step, count(*) FILTER (in_template) AS n_template_rows,
    count(*) FILTER (NOT in_template) AS n_targets,
    CASE WHEN n_targets = 0 THEN 'no_target' WHEN n_template_rows = 0 THEN 'not_in_template'
        WHEN count(*) > 2 THEN 'repeated' WHEN coalesce(max(impressions), '') = '' THEN 'no_list' ELSE 'ok'
    END AS status
FROM (
    SELECT user_id, session_id, timestamp, step, NULL AS impressions, true AS in_template FROM submission_template
    UNION ALL
    SELECT DISTINCT user_id, session_id, timestamp, step, impressions, false
    FROM test_actions WHERE action_type = 'clickout item' AND reference IS NULL
)
GROUP BY user_id, session_id, step
