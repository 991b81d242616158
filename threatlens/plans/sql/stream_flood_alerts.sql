SELECT window_start, source_ip, count(*) AS n_requests, sum(is_error)::BIGINT AS n_errors,
       count(*) FILTER (http_method = 'GET' AND url_path = '/') AS n_root_gets,
       coalesce(sum(response_size), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT *, unnest({{window_starts}}) AS window_start FROM {{messages}} WHERE source_ip IS NOT NULL)
GROUP BY ALL HAVING n_requests >= 10
