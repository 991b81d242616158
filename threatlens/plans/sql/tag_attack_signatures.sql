SELECT log_id, {{signature}} AS signature, (signature <> 'Normal')::INTEGER AS is_attack FROM http_logs
