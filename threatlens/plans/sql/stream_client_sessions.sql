WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY source_ip ORDER BY received_at) + INTERVAL 60 SECOND
               AS is_start
    FROM {{scored_messages}} WHERE source_ip IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY source_ip ORDER BY received_at) AS session_no FROM marked
)
SELECT source_ip, min(received_at) AS session_start, max(received_at) AS last_seen, count(*) AS n_requests,
       sum(is_error)::BIGINT AS n_errors, sum(is_threat)::BIGINT AS n_threats, max(ml_score) AS max_score
FROM numbered GROUP BY source_ip, session_no
