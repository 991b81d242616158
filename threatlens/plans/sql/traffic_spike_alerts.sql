WITH counts AS (
    SELECT destination_ip, time_bucket(INTERVAL 10 SECOND, received_at) AS bucket_start, count(*) AS n_requests
    FROM {{logs}} GROUP BY ALL
),
compared AS (
    SELECT *, if(bucket_start >= min(bucket_start) OVER () + INTERVAL 300 SECOND,
                 coalesce(sum(n_requests) OVER history, 0) / 30, NULL) AS baseline
    FROM counts
    WINDOW history AS (PARTITION BY destination_ip ORDER BY epoch(bucket_start) RANGE BETWEEN 300 PRECEDING
        AND 10 PRECEDING)
)
SELECT *, coalesce(n_requests >= 10 AND n_requests > 2 * baseline, false) AS is_spike
FROM compared WHERE destination_ip IS NOT NULL
