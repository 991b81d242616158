SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, source_ip,
       count(*) AS n_events, avg(response_size) AS avg_response_size, max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest({{event_window_starts}}) AS window_start FROM {{messages}} WHERE event_time <= received_at)
WHERE received_at < window_start + INTERVAL 20 SECOND
GROUP BY ALL
