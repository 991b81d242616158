WITH events AS MATERIALIZED (SELECT * FROM {{scored_logs}} WHERE label IS NOT NULL AND ml_score IS NOT NULL),
counts AS (
    SELECT threshold_pct::INTEGER AS threshold_pct,
           count(*) FILTER (label = 1) AS true_pos, count(*) FILTER (label = 0) AS false_pos,
           count(DISTINCT source_ip) AS n_sources,
           (SELECT count(*) FROM events WHERE label = 1) AS positives,
           (SELECT count(*) FROM events WHERE label = 0) AS negatives
    FROM range(101) t(threshold_pct) LEFT JOIN events ON ml_score > threshold_pct / 100
    GROUP BY t.threshold_pct
)
SELECT threshold_pct, true_pos, false_pos, negatives - false_pos AS true_neg, positives - true_pos AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate, true_pos / nullif(positives, 0) AS recall_rate,
       false_pos / nullif(negatives, 0) AS false_pos_rate, n_sources
FROM counts
