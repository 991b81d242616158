WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT source_ip, url_path FROM http_logs
    WHERE attack_type = 'SQLi' AND contains(url_path, '?') AND {{ipv4_number}} IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.source_ip AS via, b.source_ip AS other FROM uses a JOIN uses b USING (url_path)
),
reach AS (
    SELECT source_ip, source_ip AS via FROM uses
    UNION
    SELECT source_ip, other FROM reach JOIN links USING (via)
),
members AS (SELECT source_ip, min(via) AS crew_id FROM reach GROUP BY ALL),
crews AS (
    SELECT crew_id, count(DISTINCT source_ip) AS n_members, count(DISTINCT url_path) AS n_payloads
    FROM members JOIN uses USING (source_ip) GROUP BY ALL
)
SELECT source_ip, crew_id, n_members, n_payloads FROM members JOIN crews USING (crew_id)
