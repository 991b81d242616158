WITH docs AS (SELECT line_id, {{json_object}} AS doc FROM (SELECT line_id, line_text AS text FROM alt_log_lines))
SELECT line_id,
       if(json_type(doc, 'timestamp') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'timestamp') AS timestamp_text,
       if(json_type(doc, 'source_ip') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'source_ip') AS source_ip,
       NULL::VARCHAR AS destination_ip,
       if(json_type(doc, 'method') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'method') AS http_method,
       if(json_type(doc, 'path') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'path') AS url_path,
       if(json_type(doc, 'user_agent') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'user_agent') AS user_agent,
       if(json_type(doc, 'status_code') LIKE '%INT', try_cast(doc ->> 'status_code' AS INTEGER), NULL)
           AS response_status,
       if(json_type(doc, 'response_size_bytes') LIKE '%INT', try_cast(doc ->> 'response_size_bytes' AS INTEGER), NULL)
           AS response_size,
       NULL::INTEGER AS latency_ms,
       CASE (doc -> 'attack_type')::VARCHAR
           WHEN '0' THEN 'Normal' WHEN '1' THEN 'DDoS' WHEN '2' THEN 'Brute Force' WHEN '3' THEN 'SQLi'
       END AS attack_type
FROM docs
