-- Each event's score under each model. An event without a score has no row.
SELECT model_name, log_id, sum(threat_share) / count(*) AS ml_score
FROM {{logs}} JOIN {{leaves}} ON {{reaches_leaf}}
GROUP BY ALL
