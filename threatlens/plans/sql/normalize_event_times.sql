SELECT log_id, event_time,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS iso_offset,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS iso_z,
       strftime(timezone('Europe/Berlin', timezone('UTC', event_time)), '%H:%M:%S') AS local_time
FROM (SELECT log_id, {{event_time}} AS event_time FROM http_logs)
