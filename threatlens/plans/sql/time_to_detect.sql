WITH attacks AS (
    SELECT *, min(received_at) FILTER (is_threat = 1) OVER (PARTITION BY source_ip, attack_type) AS first_flagged
    FROM {{scored_logs}} WHERE label = 1 AND source_ip IS NOT NULL
)
SELECT source_ip, attack_type, count(*) AS n_events, min(received_at) AS first_seen, first_flagged,
       epoch_ms(first_flagged) - epoch_ms(first_seen) AS delay_ms,
       count(*) FILTER (first_flagged IS NULL OR received_at < first_flagged) AS n_before
FROM attacks GROUP BY source_ip, attack_type, first_flagged
