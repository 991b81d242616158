WITH scores AS (
    SELECT log_id, max(ml_score) FILTER (model_name = 'live') AS live,
           max(ml_score) FILTER (model_name = 'candidate') AS candidate
    FROM {{log_scores}} GROUP BY ALL
),
events AS (SELECT *, received_at > {{last_log_time}} - INTERVAL 300 SECOND AS is_recent FROM {{logs}})
SELECT source_ip, count(*) AS n_scored,
       count(*) FILTER (live > 0.5 AND candidate > 0.5) AS n_both,
       count(*) FILTER (live > 0.5 AND candidate <= 0.5) AS n_live_only,
       count(*) FILTER (live <= 0.5 AND candidate > 0.5) AS n_candidate_only,
       max(abs(live - candidate)) AS max_score_gap,
       bool_or(live > 0.5 AND is_recent) AS blocked_live,
       bool_or(candidate > 0.5 AND is_recent) AS blocked_candidate
FROM events JOIN scores USING (log_id)
WHERE source_ip IS NOT NULL
GROUP BY source_ip
HAVING max(greatest(live, candidate)) > 0.5
