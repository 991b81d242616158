SELECT write_id, store_key, source_ip,
       CASE WHEN NOT has_value THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN source_ip IS NULL THEN 'no_source'
            WHEN store_key <> 'threat:' || source_ip THEN 'key_mismatch'
            WHEN ml_score IS NULL OR ml_score <= 0.5 OR ml_score > 1 THEN 'bad_score'
            WHEN {{event_time}} IS NULL THEN 'bad_time'
       END AS fault
FROM {{writes}} WHERE is_threat_key AND fault IS NOT NULL
