WITH events AS MATERIALIZED ({{scored_logs}}),
lists AS (SELECT {{last_log_time}} + to_seconds(unnest([-3600, -150, 0, 150])) AS list_time),
totals AS (
    SELECT list_time, count(*) AS n_published, sum(is_threat)::BIGINT AS n_threats
    FROM lists JOIN events ON received_at <= list_time GROUP BY ALL
), blocks AS (
    SELECT list_time, source_ip, received_at + INTERVAL 300 SECOND AS expires_at, ml_score
    FROM lists JOIN events ON received_at <= list_time
    WHERE is_threat = 1 AND source_ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_time, source_ip ORDER BY received_at DESC, log_id DESC) = 1
)
SELECT list_time, source_ip, expires_at, ml_score, n_published, n_published AS n_processed, n_threats,
       count(*) OVER (PARTITION BY list_time) AS n_stored
FROM blocks JOIN totals USING (list_time)
WHERE expires_at > list_time
