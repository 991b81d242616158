WITH levels AS (
    SELECT is_threat, {{ipv4_number}} AS address, unnest([24, 16, 8, 0]) AS prefix_length FROM {{scored_logs}}
),
placed AS (SELECT *, (address >> (32 - prefix_length)) << (32 - prefix_length) AS first_address FROM levels)
SELECT {{cidr}} AS cidr, prefix_length, count(*) AS n_requests, count(DISTINCT address) AS n_sources,
       sum(is_threat)::BIGINT AS n_threats, count(DISTINCT address) FILTER (is_threat = 1) AS n_flagged_sources,
       avg(is_threat) AS threat_rate
FROM placed WHERE address IS NOT NULL GROUP BY ALL
