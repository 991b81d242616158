WITH kinds AS (
    SELECT DISTINCT model_name, unnest(['DDoS', 'SQLi', 'Brute Force', 'any']) AS attack_kind FROM forest_nodes
),
ranked AS (
    SELECT model_name, attack_kind, label,
           avg(label) OVER (PARTITION BY model_name, attack_kind ORDER BY ml_score DESC) AS precision_rate,
           sum(1 - label) OVER (PARTITION BY model_name, attack_kind ORDER BY ml_score)
               - sum(1 - label) OVER (PARTITION BY model_name, attack_kind, ml_score) / 2 AS wins
    FROM {{logs}} JOIN {{log_scores}} USING (log_id) JOIN kinds USING (model_name)
    WHERE label = 0 OR label = 1 AND attack_kind IN (attack_type, 'any')
)
SELECT model_name, attack_kind, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       sum(wins) FILTER (label = 1) / nullif(n_positive * n_negative, 0) AS roc_auc,
       avg(precision_rate) FILTER (label = 1) AS average_precision
FROM kinds LEFT JOIN ranked USING (model_name, attack_kind)
GROUP BY model_name, attack_kind
