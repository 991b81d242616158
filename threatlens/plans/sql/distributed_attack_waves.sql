WITH hot AS (
    SELECT destination_ip, time_bucket(INTERVAL 10 SECOND, received_at) AS bucket_start,
           count(*) AS n_requests, sum(is_threat) AS n_threats,
           list(DISTINCT source_ip) FILTER (is_threat = 1 AND source_ip IS NOT NULL) AS sources
    FROM {{scored_logs}} WHERE destination_ip IS NOT NULL
    GROUP BY ALL HAVING n_threats >= 3 AND len(sources) >= 2 AND n_threats * 4 >= n_requests
),
numbered AS (
    SELECT *, epoch(bucket_start) - 10 * row_number() OVER (PARTITION BY destination_ip ORDER BY bucket_start) AS wave
    FROM hot
)
SELECT destination_ip, min(bucket_start) AS wave_start, max(bucket_start) + INTERVAL 10 SECOND AS wave_end,
       sum(n_requests)::BIGINT AS n_requests, sum(n_threats)::BIGINT AS n_threats,
       len(list_distinct(flatten(list(sources)))) AS n_sources, max(n_threats)::BIGINT AS peak_threats
FROM numbered GROUP BY destination_ip, wave
