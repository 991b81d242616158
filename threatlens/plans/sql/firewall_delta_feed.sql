WITH syncs AS (
    SELECT unnest(generate_series(min(next_minute), max(next_minute), INTERVAL 1 MINUTE)) AS sync_time
    FROM (SELECT date_trunc('minute', written_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS next_minute
        FROM {{writes}})
),
listed AS (
    SELECT sync_time, store_key FROM syncs JOIN {{blocked_spans}} ON written_at <= sync_time AND sync_time < ends_at
),
listed_before AS (SELECT sync_time + INTERVAL 1 MINUTE AS sync_time, store_key FROM listed),
changes AS (
    SELECT *, 'add' AS list_action FROM (FROM listed EXCEPT FROM listed_before)
    UNION ALL SELECT *, 'remove' FROM (FROM listed_before EXCEPT FROM listed)
)
SELECT sync_time, store_key, store_key[8:] AS address, list_action FROM changes JOIN syncs USING (sync_time)
