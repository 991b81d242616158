WITH ticks AS (
    SELECT source_ip, received_at, max(ml_score) AS max_score, received_at + INTERVAL 300 SECOND AS expires_at
    FROM {{scored_messages}} WHERE is_threat = 1 AND source_ip IS NOT NULL GROUP BY ALL
),
linked AS (
    SELECT *, lag(expires_at) OVER in_order AS blocked_until, lead(received_at) OVER in_order AS next_at
    FROM ticks WINDOW in_order AS (PARTITION BY source_ip ORDER BY received_at)
)
SELECT source_ip, received_at AS changed_at, if(received_at < blocked_until, 'renew', 'block') AS change_type, max_score
FROM linked
UNION ALL
SELECT source_ip, expires_at, 'expire', NULL
FROM linked
WHERE next_at >= expires_at OR next_at IS NULL AND {{last_message_time}} > expires_at + INTERVAL 10 SECOND
