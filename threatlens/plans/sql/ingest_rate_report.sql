WITH buckets AS (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS bucket_end, count(*) AS n_events
    FROM {{logs}} GROUP BY ALL
)
SELECT *, (sum(n_events) OVER (ORDER BY bucket_end))::BIGINT AS total,
       total / (epoch(bucket_end) - epoch(min(bucket_end) OVER ()) + 5) AS eps
FROM buckets
