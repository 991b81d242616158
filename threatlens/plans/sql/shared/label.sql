CASE WHEN attack_type IN ('DDoS', 'SQLi', 'Brute Force') THEN 1 WHEN attack_type = 'Normal' THEN 0 END
