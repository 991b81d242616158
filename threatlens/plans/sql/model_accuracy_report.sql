WITH predictions AS (
    SELECT model_name, sample_id, label, sum(threat_share) / count(*) > 0.5 AS is_flagged
    FROM training_samples JOIN {{leaves}} ON {{reaches_leaf}} GROUP BY ALL
)
SELECT model_name, count(*) AS n_samples,
       count(*) FILTER (is_flagged AND label = 1) AS true_pos, count(*) FILTER (is_flagged AND label = 0) AS false_pos,
       count(*) FILTER (NOT is_flagged AND label = 0) AS true_neg,
       count(*) FILTER (NOT is_flagged AND label = 1) AS false_neg,
       (true_pos + true_neg) / n_samples AS accuracy,
       printf('%.2f%%', ((true_pos + true_neg) * 20000 + n_samples) // (2 * n_samples) / 100) AS accuracy_label
FROM predictions GROUP BY model_name
