WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT item_id, count(*) AS degree, sum(n_sessions)::BIGINT AS strength, count(*) OVER () AS n
    FROM edges GROUP BY item_id
), flows AS MATERIALIZED (
    SELECT item_id, other_id, n, n_sessions / strength AS part FROM edges JOIN nodes USING (item_id)
), walk AS (
    SELECT 0 AS iteration, item_id, 1 / n AS centrality FROM nodes
    UNION ALL
    SELECT iteration + 1, other_id, 0.15 / n + 0.85 * sum(centrality * part)
    FROM walk JOIN flows USING (item_id) WHERE iteration < 20 GROUP BY iteration, other_id, n
)
SELECT item_id, degree, strength, centrality FROM walk JOIN nodes USING (item_id) WHERE iteration = 20
