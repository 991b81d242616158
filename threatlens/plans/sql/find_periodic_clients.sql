WITH ticks AS (
    SELECT source_ip, destination_ip, split_part(url_path, '?', 1) AS base_path, received_at,
           count(*) AS n, sum(is_threat) AS threats
    FROM {{scored_logs}}
    WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL AND url_path IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, epoch_ms(received_at)
              - lag(epoch_ms(received_at)) OVER (PARTITION BY source_ip, destination_ip, base_path ORDER BY received_at)
              AS gap
    FROM ticks
), callers AS (
    SELECT source_ip, destination_ip, base_path, list(gap ORDER BY gap) AS gaps, count(gap) AS n_gaps,
           min(received_at) AS first_seen, max(received_at) AS last_seen,
           sum(n)::BIGINT AS n_requests, sum(threats)::BIGINT AS n_threats
    FROM gaps GROUP BY ALL
)
SELECT source_ip, destination_ip, base_path, period_ms, n_gaps,
       len([gap FOR gap IN gaps IF 10 * abs(gap - period_ms) <= period_ms]) AS n_steady,
       first_seen, last_seen, n_requests, n_threats
FROM (SELECT *, gaps[(n_gaps + 1) // 2] AS period_ms FROM callers)
WHERE n_gaps >= 5 AND 4 * n_steady >= 3 * n_gaps AND period_ms >= 1000
