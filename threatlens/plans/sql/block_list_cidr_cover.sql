WITH addresses AS (SELECT DISTINCT {{ipv4_number}} AS address FROM {{active_entries}}),
networks AS (
    SELECT prefix_length, address >> (32 - prefix_length) AS network_no, count(*) AS n_addresses
    FROM (SELECT address, unnest(range(33))::INTEGER AS prefix_length FROM addresses WHERE address IS NOT NULL)
    GROUP BY ALL
),
filled AS (
    SELECT *, network_no * n_addresses AS first_address FROM networks WHERE n_addresses = 2 ** (32 - prefix_length)
)
SELECT {{cidr}} AS cidr, prefix_length, n_addresses
FROM filled f
WHERE NOT EXISTS (SELECT 1
    FROM filled p WHERE p.prefix_length = f.prefix_length - 1 AND p.network_no = f.network_no // 2)
