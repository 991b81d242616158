SELECT partition_no, offset_no, received_at, event_time, source_ip, url_path
FROM {{messages}}
WHERE received_at BETWEEN event_time AND event_time + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY received_at, partition_no, offset_no) = 1
