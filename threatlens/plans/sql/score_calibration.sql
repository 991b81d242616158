SELECT model_name, least(floor(ml_score * 10), 9)::INTEGER AS score_bin, count(*) AS n_events,
       sum(label)::BIGINT AS n_attacks, avg(ml_score) AS mean_score, avg(label) AS attack_rate,
       avg((ml_score - label) ** 2) AS brier
FROM {{logs}} JOIN {{log_scores}} USING (log_id) WHERE label IS NOT NULL GROUP BY ALL
