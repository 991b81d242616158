WITH routes AS (
    SELECT http_method,
           array_to_string(list_transform(string_split(string_split(url_path, '?')[1], '/'),
                                          lambda part: if(regexp_full_match(part, '[0-9]+'), ':id', part)), '/')
                                              AS route,
           count(*) AS n_requests, sum(is_error)::BIGINT AS n_errors, sum(is_threat)::BIGINT AS n_threats,
           count(DISTINCT source_ip) FILTER (is_threat = 1) AS n_threat_sources,
           coalesce(sum(response_size), 0)::BIGINT AS total_bytes,
           list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
    FROM {{scored_logs}} GROUP BY ALL
)
SELECT * EXCLUDE (latencies),
       latencies[(50 * len(latencies) + 99) // 100] AS p50_latency_ms,
       latencies[(99 * len(latencies) + 99) // 100] AS p99_latency_ms
FROM routes
