WITH trained AS (
    SELECT unnest(['response_size', 'latency_ms', 'is_error']) AS feature,
           unnest([response_size, latency_ms, is_error]) AS value
    FROM training_samples
),
live AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS period_start,
           unnest(['response_size', 'latency_ms', 'is_error']) AS feature,
           unnest([response_size, latency_ms, is_error]) AS value
    FROM {{logs}}
),
deciles AS (
    SELECT feature, list_sort(list_distinct(list_transform(range(1, 10),
           lambda k: sorted[(k * len(sorted) + 9) // 10]))) AS edges
    FROM (SELECT feature, list(value::DOUBLE ORDER BY value) AS sorted FROM trained GROUP BY ALL)
),
bins AS (
    SELECT feature, unnest(list_prepend('-inf'::DOUBLE, edges)) AS above,
           unnest(list_append(edges, 'inf'::DOUBLE)) AS up_to,
           len(edges) + 1 AS n_bins
    FROM deciles
),
expected AS (
    SELECT feature, above, (count(*) FILTER (value > above AND value <= up_to) + 1) / (count(*) + n_bins) AS q
    FROM bins JOIN trained USING (feature) GROUP BY feature, above, n_bins
),
seen AS (
    SELECT feature, period_start, above, count(value) AS n_values, count(*) - count(value) AS n_null,
           (count(*) FILTER (value > above AND value <= up_to) + 1) / (count(value) + n_bins) AS p
    FROM bins JOIN live USING (feature) GROUP BY feature, period_start, above, n_bins
)
SELECT feature, period_start, n_values, n_null, sum((p - q) * ln(p / q)) AS psi
FROM seen JOIN expected USING (feature, above) GROUP BY ALL
