-- The archive with its arrival time in UTC and the third feature.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       coalesce(response_status >= 400, false)::INTEGER AS is_error,
       {{label}} AS label
FROM http_logs
