SELECT rule_id, r.signature, count(log_id) AS n_matched, count(*) FILTER (place = 1) AS n_decided,
       count(*) FILTER (place = 1 AND label = 1) AS n_attacks, count(*) FILTER (place = 1 AND label = 0) AS n_normal,
       CASE WHEN n_matched = 0 THEN 'unused' WHEN n_decided = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM signature_rules r LEFT JOIN {{rule_matches}} USING (rule_id)
GROUP BY rule_id, r.signature
