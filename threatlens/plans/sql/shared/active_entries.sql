SELECT * FROM {{writes}}
WHERE is_threat_key AND has_value AND replaced_at IS NULL AND expires_at > {{last_write_time}}
