CASE WHEN regexp_full_match(source_ip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
     THEN CASE WHEN list_max(string_split(source_ip, '.')::BIGINT[]) < 256
               THEN list_reduce(string_split(source_ip, '.')::BIGINT[], lambda high, low: high * 256 + low) END
END
