WITH members AS (
    SELECT received_at, member.key AS member_name,
           CASE WHEN member.type LIKE '%INT' AND try_cast(member.value AS INTEGER) IS NOT NULL THEN 'int'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type)
           END AS json_kind
    FROM (SELECT DISTINCT partition_no, offset_no, received_at, doc FROM {{messages}}) m, json_each(m.doc) member
    QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no, member.key ORDER BY member.id DESC) = 1
)
SELECT member_name, json_kind, count(*) AS n_messages,
       member_name IN ('timestamp', 'source_ip', 'destination_ip', 'http_method', 'url_path', 'user_agent',
                       'response_status', 'response_size', 'latency_ms', 'attack_type') AS in_schema,
       min(received_at) AS first_seen
FROM members GROUP BY member_name, json_kind
