SELECT log_id, response_size, latency_ms, is_error, ml_score, is_threat FROM {{scored_logs}}
