WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS period_start, source_ip,
           count(*) AS n_threats, max(ml_score) AS max_score
    FROM {{scored_logs}} WHERE is_threat = 1 AND source_ip IS NOT NULL GROUP BY ALL
)
SELECT period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY n_threats DESC, max_score DESC, source_ip))::INTEGER
           AS offender_rank,
       source_ip, n_threats, max_score, n_threats / sum(n_threats) OVER (PARTITION BY period_start) AS share_of_threats
FROM counts QUALIFY offender_rank <= 10
