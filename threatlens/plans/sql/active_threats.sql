SELECT store_key, expires_at, unnest({{log_fields}}), is_error, is_threat, ml_score FROM {{active_entries}}
