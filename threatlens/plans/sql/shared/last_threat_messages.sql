SELECT * FROM {{scored_messages}}
WHERE is_threat = 1 AND source_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY received_at DESC, partition_no DESC, offset_no DESC) = 1
