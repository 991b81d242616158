SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS batch_start, count(*) AS n_records,
       sum(is_threat)::BIGINT AS n_threats, sum(is_threat) > 0 AS any_threat
FROM {{scored_messages}} GROUP BY ALL
