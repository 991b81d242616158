SELECT log_id, coalesce(n_matches, 0) AS n_matches, rule_id, coalesce(signature, 'Normal') AS signature
FROM http_logs LEFT JOIN (SELECT * FROM {{rule_matches}} WHERE place = 1) USING (log_id)
