-- Every pair of a request and a rule that matches it. The best-ranked rule has place 1.
SELECT log_id, label, rule_id, signature,
       row_number() OVER (PARTITION BY log_id ORDER BY priority, rule_id) AS place,
       count(*) OVER (PARTITION BY log_id) AS n_matches
FROM {{logs}} l
JOIN signature_rules r
  ON (r.http_method IS NULL OR l.http_method = r.http_method)
 AND (r.response_status IS NULL OR l.response_status = r.response_status)
 AND (path_equals IS NULL OR url_path = path_equals)
 AND (path_contains IS NULL OR contains(url_path, path_contains))
 AND (agent_prefix IS NULL OR starts_with(user_agent, agent_prefix))
