WITH own AS (
    SELECT source_ip AS address, max(received_at) + INTERVAL 300 SECOND AS own_expires_at
    FROM {{scored_logs}}
    WHERE is_threat = 1 AND source_ip IS NOT NULL AND received_at <= {{last_write_time}}
    GROUP BY ALL HAVING own_expires_at > {{last_write_time}}
),
shared AS (SELECT store_key[8:] AS address, expires_at AS shared_expires_at FROM {{active_entries}})
SELECT address, own_expires_at, shared_expires_at,
       CASE WHEN shared_expires_at IS NULL THEN 'own' WHEN own_expires_at IS NULL THEN 'shared' ELSE 'both' END
           AS blocked_by
FROM own FULL JOIN shared USING (address)
