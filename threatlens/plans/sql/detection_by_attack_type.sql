SELECT attack_type, count(*) AS n_events, count(*) - count(ml_score) AS n_unscored,
       count(*) FILTER (by_model) AS n_model, count(*) FILTER (by_signature) AS n_signature,
       count(*) FILTER (by_model AND by_signature) AS n_both,
       count(*) FILTER (NOT by_model AND NOT by_signature) AS n_neither,
       n_model / n_events AS model_rate, avg(ml_score) AS mean_score
FROM (SELECT *, is_threat = 1 AS by_model, {{signature}} <> 'Normal' AS by_signature FROM {{scored_logs}})
GROUP BY attack_type
