SELECT store_key,
       row_number() OVER (ORDER BY event_time DESC NULLS LAST, store_key) AS board_rank,
       strftime(timezone('Europe/Berlin', timezone('UTC', event_time)), '%H:%M:%S') AS time_label,
       source_ip,
       attack_type AS attack_vector,
       CASE attack_type WHEN 'SQLi' THEN 'sqli' WHEN 'DDoS' THEN 'ddos' WHEN 'Brute Force'
           THEN 'brute' ELSE 'normal' END
           AS badge,
       concat(http_method, ' ', url_path) AS target,
       if(ml_score <> 0, printf('%.1f%%', floor(ml_score * 1000 + 0.5) / 10), '99.0%') AS confidence
FROM (SELECT *, {{event_time}} AS event_time FROM {{active_entries}})
