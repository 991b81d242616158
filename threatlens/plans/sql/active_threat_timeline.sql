WITH polls AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 2 SECOND, min(written_at) - INTERVAL 1 MICROSECOND) + INTERVAL 2 SECOND,
        max(written_at), INTERVAL 2 SECOND)) AS poll_time
    FROM {{writes}}
)
SELECT poll_time, count(store_key) AS n_active, count(store_key) > 0 AS alert
FROM polls LEFT JOIN {{blocked_spans}} ON written_at <= poll_time AND poll_time < ends_at
GROUP BY ALL
