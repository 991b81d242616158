-- The ten log fields of the JSON object "doc".
struct_pack(
    timestamp_text := if(json_type(doc, 'timestamp') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'timestamp'),
    source_ip := if(json_type(doc, 'source_ip') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'source_ip'),
    destination_ip := if(json_type(doc, 'destination_ip') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL,
        doc ->> 'destination_ip'),
    http_method := if(json_type(doc, 'http_method') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'http_method'),
    url_path := if(json_type(doc, 'url_path') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'url_path'),
    user_agent := if(json_type(doc, 'user_agent') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'user_agent'),
    response_status := if(json_type(doc, 'response_status') LIKE '%INT', try_cast(doc ->> 'response_status' AS INTEGER),
        NULL),
    response_size := if(json_type(doc, 'response_size') LIKE '%INT', try_cast(doc ->> 'response_size' AS INTEGER),
        NULL),
    latency_ms := if(json_type(doc, 'latency_ms') LIKE '%INT', try_cast(doc ->> 'latency_ms' AS INTEGER), NULL),
    attack_type := if(json_type(doc, 'attack_type') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, doc ->> 'attack_type')
)
