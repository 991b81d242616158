WITH texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at), store_value AS text FROM store_writes
),
docs AS (SELECT *, {{json_object}} AS doc FROM texts)
SELECT *, unnest({{log_fields}}),
       if(json_type(doc, 'is_error') LIKE '%INT', try_cast(doc ->> 'is_error' AS INTEGER), NULL) AS is_error,
       if(json_type(doc, 'is_threat') LIKE '%INT', try_cast(doc ->> 'is_threat' AS INTEGER), NULL) AS is_threat,
       if(json_type(doc, 'ml_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'ml_score' AS DOUBLE), NULL)
           AS ml_score,
       starts_with(store_key, 'threat:') AS is_threat_key,
       coalesce(store_value <> '', false) AS has_value,
       written_at + INTERVAL 300 SECOND AS expires_at,
       lead(written_at) OVER (PARTITION BY store_key ORDER BY written_at, write_id) AS replaced_at
FROM docs
