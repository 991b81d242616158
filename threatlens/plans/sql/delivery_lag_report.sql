WITH periods AS (
    SELECT destination_ip, time_bucket(INTERVAL 5 MINUTE, received_at) AS period_start,
           count(*) AS n_events,
           count(*) - count(lag) AS n_no_time,
           count(*) FILTER (lag < 0) AS n_future,
           count(*) FILTER (lag > 10000000) AS n_late,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT *, epoch_us(received_at) - epoch_us({{event_time}}) AS lag FROM {{logs}})
    GROUP BY ALL
)
SELECT * EXCLUDE (lags),
       lags[(50 * len(lags) + 99) // 100] AS p50_lag_us,
       lags[(99 * len(lags) + 99) // 100] AS p99_lag_us,
       lags[-1] AS max_lag_us
FROM periods
