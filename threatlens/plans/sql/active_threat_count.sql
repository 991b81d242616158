SELECT count(*) AS threat_count, count(*) > 0 AS alert FROM {{active_entries}}
