WITH raw AS (SELECT log_id, source_ip, url_path, url_path AS path FROM http_logs),
once AS (SELECT * REPLACE ({{path_decoded_once}} AS path) FROM raw),
twice AS (SELECT * REPLACE ({{path_decoded_once}} AS path) FROM once),
lowered AS (
    SELECT *, array_to_string(
               list_transform(string_split(path, ''), lambda c: if(c BETWEEN 'A' AND 'Z', lower(c), c)), ''
           ) AS decoded_path,
           [$$' or $$, $$' --$$, 'drop table', 'union select'] AS fragments
    FROM twice
)
SELECT log_id, source_ip, decoded_path,
       list_filter(fragments, lambda f: contains(decoded_path, f))[1] AS fragment,
       len(list_filter(fragments, lambda f: contains(url_path, upper(f)))) = 0 AS was_hidden
FROM lowered WHERE fragment IS NOT NULL
