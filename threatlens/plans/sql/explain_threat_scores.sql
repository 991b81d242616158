SELECT log_id, sum(threat_share) / count(*) AS ml_score,
       (SELECT avg(threat_share) FROM forest_nodes WHERE model_name = 'live' AND node_depth = 0) AS base_score,
       avg(size_credit) AS size_effect, avg(latency_credit) AS latency_effect, avg(error_credit) AS error_effect
FROM {{logs}} JOIN {{leaves}} ON {{reaches_leaf}}
WHERE model_name = 'live'
GROUP BY log_id
HAVING ml_score > 0.5
