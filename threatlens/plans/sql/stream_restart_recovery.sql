SELECT DISTINCT partition_no, offset_no, received_at, source_ip, attack_type, ml_score
FROM {{scored_messages}} WHERE is_threat = 1
