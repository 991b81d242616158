WITH RECURSIVE events AS MATERIALIZED (SELECT * FROM {{scored_logs}} WHERE source_ip IS NOT NULL),
blocks AS (
    SELECT source_ip, min({'at': received_at, 'id': log_id}) AS starter FROM events WHERE is_threat = 1 GROUP BY ALL
    UNION ALL
    SELECT source_ip, min({'at': received_at, 'id': log_id})
    FROM blocks JOIN events USING (source_ip)
    WHERE is_threat = 1 AND received_at >= starter['at'] + INTERVAL 300 SECOND
    GROUP BY source_ip
),
rejected AS (
    SELECT log_id FROM events JOIN blocks USING (source_ip)
    WHERE {'at': received_at, 'id': log_id} > starter AND received_at < starter['at'] + INTERVAL 300 SECOND
),
judged AS (SELECT *, log_id IN (FROM rejected) AS is_rejected FROM events)
SELECT source_ip, count(*) AS n_requests,
       count(*) FILTER (is_threat = 1 AND NOT is_rejected) AS n_blocks,
       count(*) FILTER (is_rejected) AS n_rejected,
       count(*) FILTER (is_rejected AND label = 0) AS n_normal_rejected,
       count(*) FILTER (NOT is_rejected AND label = 1) AS n_attacks_served,
       max(received_at) FILTER (is_threat = 1 AND NOT is_rejected) AS last_block_at
FROM judged GROUP BY source_ip HAVING n_blocks > 0
