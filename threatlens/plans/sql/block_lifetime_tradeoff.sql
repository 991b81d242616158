WITH aged AS (
    SELECT source_ip, CASE label WHEN 1 THEN 'attack' WHEN 0 THEN 'normal' ELSE 'unknown' END AS traffic_class,
           epoch_us(received_at) - max(if(is_threat = 1, epoch_us(received_at), NULL)) OVER (
               PARTITION BY source_ip ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS age
    FROM {{scored_logs}}
),
tried AS (
    SELECT *, source_ip IS NOT NULL AND age < ttl_seconds::BIGINT * 1000000 AS is_covered
    FROM (SELECT *, unnest([30, 60, 300, 900, 3600]) AS ttl_seconds FROM aged)
)
SELECT ttl_seconds, traffic_class, count(*) AS n_events, count(*) FILTER (is_covered) AS n_covered,
       n_covered / n_events AS covered_share, count(DISTINCT source_ip) FILTER (is_covered) AS n_sources_covered
FROM tried GROUP BY ttl_seconds, traffic_class
