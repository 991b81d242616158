SELECT m.*, ml_score, coalesce(ml_score > 0.5, false)::INTEGER AS is_threat
FROM {{messages}} m
LEFT JOIN (SELECT * FROM {{message_scores}} WHERE model_name = 'live') USING (partition_no, offset_no)
