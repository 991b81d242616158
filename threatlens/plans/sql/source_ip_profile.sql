WITH top_paths AS (
    SELECT source_ip, first(url_path ORDER BY n DESC, url_path) AS top_path
    FROM (SELECT source_ip, url_path, count(*) AS n FROM http_logs WHERE url_path IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT source_ip, count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen,
       sum(is_error)::BIGINT AS n_errors, coalesce(sum(response_size), 0)::BIGINT AS total_bytes,
       count(DISTINCT url_path) AS n_paths, count(DISTINCT user_agent) AS n_agents, top_path,
       sum(is_threat)::BIGINT AS n_threats, max(ml_score) AS max_score
FROM {{scored_logs}} LEFT JOIN top_paths USING (source_ip)
WHERE source_ip IS NOT NULL
GROUP BY ALL
