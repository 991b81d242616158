SELECT source_ip, count(*) AS n_entries FROM {{active_entries}} WHERE source_ip IS NOT NULL GROUP BY ALL
