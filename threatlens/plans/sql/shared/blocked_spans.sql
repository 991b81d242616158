-- When each write keeps its key on the block list.
SELECT *, least(expires_at, replaced_at) AS ends_at FROM {{writes}} WHERE is_threat_key AND has_value
