SELECT l.*, ml_score, coalesce(ml_score > 0.5, false)::INTEGER AS is_threat
FROM {{logs}} l
LEFT JOIN (SELECT * FROM {{log_scores}} WHERE model_name = 'live') USING (log_id)
