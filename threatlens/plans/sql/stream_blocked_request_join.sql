SELECT partition_no, offset_no, m.source_ip, received_at,
       count(DISTINCT write_id) AS n_reports, max(written_at) AS last_reported_at
FROM {{messages}} m
JOIN {{writes}} ON store_key = 'threat:' || m.source_ip AND has_value AND written_at <= received_at
    AND received_at < expires_at
GROUP BY ALL
