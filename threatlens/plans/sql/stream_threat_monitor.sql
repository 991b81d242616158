WITH traffic AS (
    SELECT source_ip, count(*) AS n_windows, max(avg_response_size) AS peak_avg_response_size,
           max(max_latency_ms) AS max_latency_ms
    FROM {{message_window_stats}} WHERE source_ip IS NOT NULL GROUP BY ALL
)
SELECT traffic.*, received_at AS flagged_at, ml_score,
       coalesce(received_at + INTERVAL 300 SECOND > {{last_message_time}}, false) AS is_blocked
FROM traffic LEFT JOIN {{last_threat_messages}} USING (source_ip)
