WITH events AS (
    SELECT *, {{event_time}} AS event_time, received_at > {{last_log_time}} - INTERVAL 1 HOUR AS in_second_load
    FROM {{logs}}
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, source_ip,
       count(*) AS n_events, avg(response_size) AS avg_response_size, max(latency_ms) AS max_latency_ms,
       CASE WHEN bool_and(in_second_load) THEN 'inserted' WHEN bool_or(in_second_load) THEN 'updated' ELSE 'kept' END
           AS merge_action
FROM (SELECT *, unnest({{event_window_starts}}) AS window_start FROM events WHERE event_time IS NOT NULL)
GROUP BY ALL
