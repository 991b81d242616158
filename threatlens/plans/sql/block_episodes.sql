WITH marked AS (
    SELECT *, coalesce(received_at >= lag(received_at) OVER in_order + INTERVAL 300 SECOND, true) AS is_start
    FROM {{scored_logs}} WHERE is_threat = 1 AND source_ip IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_ip ORDER BY received_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY source_ip ORDER BY received_at) AS episode_no FROM marked
)
SELECT source_ip, episode_no, min(received_at) AS blocked_from, max(received_at) + INTERVAL 300 SECOND AS blocked_until,
       count(*) AS n_threats, max(ml_score) AS max_score
FROM numbered GROUP BY ALL
