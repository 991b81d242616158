WITH turns AS (
    SELECT DISTINCT partition_no, offset_no, received_at, source_ip,
           if(received_at < {{last_message_time}} - INTERVAL 1800 SECOND, 'live', 'candidate') AS model_name
    FROM {{messages}}
)
SELECT source_ip, received_at AS flagged_at, received_at + INTERVAL 300 SECOND AS expires_at, model_name, ml_score,
       count(*) FILTER (model_name = 'live') OVER (PARTITION BY source_ip) AS n_live,
       count(*) FILTER (model_name = 'candidate') OVER (PARTITION BY source_ip) AS n_candidate
FROM turns JOIN {{message_scores}} USING (partition_no, offset_no, model_name)
WHERE ml_score > 0.5 AND source_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY received_at DESC, partition_no DESC, offset_no DESC) = 1
