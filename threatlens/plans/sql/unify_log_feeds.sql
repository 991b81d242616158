WITH feeds AS (
    SELECT * EXCLUDE (log_id, received_at), 1 AS feed_no FROM http_logs
    UNION ALL BY NAME SELECT unnest({{log_fields}}), 2 AS feed_no FROM {{messages}}
    UNION ALL BY NAME SELECT * EXCLUDE (line_id), 3 AS feed_no FROM {{alt_events}}
)
SELECT * EXCLUDE (feed_no), count(*) AS n_copies, ['archive', 'topic', 'alt'][min(feed_no)] AS feed
FROM (SELECT *, {{event_time}} AS event_time FROM feeds)
WHERE event_time IS NOT NULL
GROUP BY ALL
