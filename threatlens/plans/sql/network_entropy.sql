SELECT window_start, count(*) AS n_requests, count(DISTINCT source_ip) AS n_sources,
       if(count(source_ip) > 0, entropy(source_ip), NULL) AS source_entropy,
       if(count(url_path) > 0, entropy(url_path), NULL) AS path_entropy
FROM (SELECT *, unnest({{window_starts}}) AS window_start FROM {{logs}})
GROUP BY ALL
