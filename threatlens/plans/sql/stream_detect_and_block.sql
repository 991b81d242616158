SELECT 'threat:' || source_ip AS store_key, unnest({{log_fields}}), is_error, is_threat, ml_score,
       received_at AS flagged_at, received_at + INTERVAL 300 SECOND AS expires_at,
       received_at + INTERVAL 300 SECOND > {{last_message_time}} AS is_active
FROM {{last_threat_messages}}
