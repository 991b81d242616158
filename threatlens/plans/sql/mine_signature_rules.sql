WITH requests AS MATERIALIZED (
    SELECT http_method, url_path, user_agent, response_status, attack_type,
           log_id NOT IN (SELECT log_id FROM {{rule_matches}}) AS is_new, count(*) AS n
    FROM {{logs}} WHERE label IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT DISTINCT attack_type AS signature,
           if(used & 1 > 0, http_method, NULL) AS http_method, if(used & 2 > 0, url_path, NULL) AS path_equals,
           if(used & 4 > 0, user_agent, NULL) AS agent_prefix,
           if(used & 8 > 0, response_status, NULL) AS response_status
    FROM requests, range(1, 16) AS subsets(used)
    WHERE attack_type != 'Normal'
), good AS MATERIALIZED (
    SELECT c.*, sum(n)::BIGINT AS n_matched, sum(if(attack_type = signature, n, 0))::BIGINT AS n_hits,
           sum(if(attack_type = signature AND is_new, n, 0))::BIGINT AS n_new
    FROM candidates c JOIN requests r
        ON (c.http_method IS NULL OR c.http_method = r.http_method)
        AND (path_equals IS NULL OR path_equals = url_path)
        AND (agent_prefix IS NULL OR starts_with(user_agent, agent_prefix))
        AND (c.response_status IS NULL OR c.response_status = r.response_status)
    WHERE coalesce(c.http_method, path_equals, agent_prefix, c.response_status::VARCHAR) IS NOT NULL
    GROUP BY ALL
    HAVING n_hits >= 10 AND 10 * n_hits >= 9 * n_matched
)
SELECT own.*
FROM good own JOIN good wider
    ON wider.signature = own.signature
    AND (wider.http_method IS NULL OR wider.http_method = own.http_method)
    AND (wider.path_equals IS NULL OR wider.path_equals = own.path_equals)
    AND (wider.agent_prefix IS NULL OR starts_with(own.agent_prefix, wider.agent_prefix))
    AND (wider.response_status IS NULL OR wider.response_status = own.response_status)
GROUP BY ALL
HAVING count(*) = 1
