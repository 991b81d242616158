SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, source_ip,
       avg(response_size) AS avg_response_size, max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest({{window_starts}}) AS window_start FROM {{messages}})
GROUP BY ALL
