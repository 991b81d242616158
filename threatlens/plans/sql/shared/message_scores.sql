SELECT model_name, partition_no, offset_no, sum(threat_share) / count(*) AS ml_score
FROM (SELECT DISTINCT partition_no, offset_no, response_size, latency_ms, is_error FROM {{messages}})
JOIN {{leaves}} ON {{reaches_leaf}}
GROUP BY ALL
