WITH fates AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, written_at) AS period_start,
           CASE WHEN replaced_at IS NOT NULL THEN 'superseded'
                WHEN expires_at <= {{last_write_time}} THEN 'expired'
                WHEN NOT has_value THEN 'blank'
                ELSE 'kept'
           END AS fate
    FROM {{writes}} WHERE is_threat_key
)
SELECT period_start, count(*) AS n_writes,
       count(*) FILTER (fate = 'superseded') AS n_superseded, count(*) FILTER (fate = 'expired') AS n_expired,
       count(*) FILTER (fate = 'blank') AS n_blank, count(*) FILTER (fate = 'kept') AS n_kept, n_kept = 0 AS is_dropped
FROM fates GROUP BY period_start
