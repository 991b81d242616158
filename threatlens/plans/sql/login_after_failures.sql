WITH logins AS (SELECT * FROM {{logs}} WHERE http_method = 'POST' AND url_path = '/login')
SELECT s.log_id, s.source_ip, s.received_at, count(*) AS n_failures,
       min(f.received_at) AS first_failure_at, max(f.received_at) AS last_failure_at
FROM logins s
JOIN logins f ON f.source_ip = s.source_ip
             AND f.received_at < s.received_at AND f.received_at >= s.received_at - INTERVAL 300 SECOND
WHERE s.response_status BETWEEN 200 AND 399 AND f.response_status = 401
GROUP BY ALL HAVING n_failures >= 5
