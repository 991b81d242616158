-- Every leaf with the feature ranges that lead to it, and each feature's credit along the way.
WITH RECURSIVE walk AS (
    SELECT node_id,
           '-inf'::DOUBLE AS size_above, 'inf'::DOUBLE AS size_to,
           '-inf'::DOUBLE AS latency_above, 'inf'::DOUBLE AS latency_to,
           '-inf'::DOUBLE AS error_above, 'inf'::DOUBLE AS error_to,
           0::DOUBLE AS size_credit, 0::DOUBLE AS latency_credit, 0::DOUBLE AS error_credit
    FROM forest_nodes WHERE node_depth = 0
    UNION ALL
    SELECT c.node_id,
           if(p.feature = 'response_size' AND NOT is_left, greatest(size_above, p.threshold), size_above),
           if(p.feature = 'response_size' AND is_left, least(size_to, p.threshold), size_to),
           if(p.feature = 'latency_ms' AND NOT is_left, greatest(latency_above, p.threshold), latency_above),
           if(p.feature = 'latency_ms' AND is_left, least(latency_to, p.threshold), latency_to),
           if(p.feature = 'is_error' AND NOT is_left, greatest(error_above, p.threshold), error_above),
           if(p.feature = 'is_error' AND is_left, least(error_to, p.threshold), error_to),
           size_credit + if(p.feature = 'response_size', c.threat_share - p.threat_share, 0),
           latency_credit + if(p.feature = 'latency_ms', c.threat_share - p.threat_share, 0),
           error_credit + if(p.feature = 'is_error', c.threat_share - p.threat_share, 0)
    FROM walk
    JOIN (SELECT *, unnest([true, false]) AS is_left FROM forest_nodes WHERE feature <> 'leaf') p USING (node_id)
    JOIN forest_nodes c ON c.node_id = if(is_left, p.left_id, p.right_id)
)
SELECT * FROM walk JOIN forest_nodes USING (node_id) WHERE feature = 'leaf'
