WITH judged AS (
    SELECT *, CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN event_time IS NULL THEN 'bad_time'
                   WHEN coalesce(source_ip, '') = '' THEN 'no_source'
                   WHEN response_status >= 0 AND response_size >= 0 AND latency_ms >= 0 THEN 'ok'
                   ELSE 'bad_number'
              END AS verdict
    FROM {{messages}}
)
SELECT DISTINCT partition_no, offset_no, verdict,
       if(verdict = 'ok', date_trunc('hour', event_time), NULL) AS event_hour,
       if(verdict = 'ok', source_ip, NULL) AS source_ip,
       if(verdict = 'ok', NULL, octet_length(payload)) AS payload_bytes
FROM judged
