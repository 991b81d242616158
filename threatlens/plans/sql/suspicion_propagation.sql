WITH RECURSIVE links AS (
    SELECT DISTINCT source_ip, user_agent, coalesce(max(label) OVER (PARTITION BY source_ip), 0) AS start
    FROM {{logs}} QUALIFY source_ip <> '' AND user_agent <> ''
),
steps AS (
    SELECT *, start::DOUBLE AS suspicion, 0 AS step FROM links
    UNION ALL
    SELECT source_ip, user_agent, start, 0.15 * start + 0.85 * avg(of_agent) OVER (PARTITION BY source_ip), step + 1
    FROM (SELECT *, avg(suspicion) OVER (PARTITION BY user_agent) AS of_agent FROM steps WHERE step < 10)
)
SELECT source_ip, start = 1 AS is_known, count(*) AS n_agents, max(suspicion) AS suspicion
FROM steps WHERE step = 10 GROUP BY ALL
