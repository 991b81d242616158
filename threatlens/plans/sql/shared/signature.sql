CASE WHEN starts_with(user_agent, 'sqlmap') OR regexp_matches(url_path, $$' OR |' --|DROP TABLE|UNION SELECT$$)
    THEN 'SQLi'
     WHEN http_method = 'POST' AND url_path = '/login' AND response_status = 401 THEN 'Brute Force'
     WHEN http_method = 'GET' AND url_path = '/' THEN 'DDoS'
     ELSE 'Normal'
END
