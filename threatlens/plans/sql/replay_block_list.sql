SELECT * EXCLUDE (received_at, label, ml_score), ml_score,
       received_at AS flagged_at, received_at + INTERVAL 300 SECOND AS expires_at,
       expires_at > {{last_log_time}} AS is_active,
       count(*) OVER (PARTITION BY source_ip) AS n_threats
FROM {{scored_logs}}
WHERE is_threat = 1 AND source_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY received_at DESC, log_id DESC) = 1
