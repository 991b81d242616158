SELECT log_id,
       printf('  [BLOCKED] IP: %s | Type: %s | Score: %.2f',
              coalesce(source_ip, 'None'), coalesce(attack_type, 'None'), floor(ml_score * 100 + 0.5) / 100)
                  AS audit_line
FROM {{scored_logs}} WHERE is_threat = 1
