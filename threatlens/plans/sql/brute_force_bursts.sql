WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY source_ip ORDER BY received_at) + INTERVAL 30 SECOND
               AS is_start
    FROM {{logs}}
    WHERE source_ip IS NOT NULL AND http_method = 'POST' AND url_path = '/login' AND response_status = 401
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY source_ip ORDER BY received_at) AS burst_no FROM marked
)
SELECT source_ip, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS n_failures,
       count(DISTINCT user_agent) AS n_agents, count(DISTINCT destination_ip) AS n_servers
FROM numbered GROUP BY source_ip, burst_no HAVING n_failures >= 5
