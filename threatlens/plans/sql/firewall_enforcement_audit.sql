SELECT log_id, l.source_ip, received_at, l.attack_type, write_id,
       epoch_ms(received_at) - epoch_ms(written_at) AS block_age_ms, ml_score AS stored_score
FROM {{logs}} l
JOIN {{blocked_spans}} ON store_key = 'threat:' || l.source_ip AND written_at <= received_at AND received_at < ends_at
