WITH texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at), try(decode(payload)) AS text
    FROM log_messages
),
docs AS (SELECT *, {{json_object}} AS doc FROM texts),
events AS (SELECT *, unnest({{log_fields}}) FROM docs)
SELECT *, coalesce(response_status >= 400, false)::INTEGER AS is_error, {{event_time}} AS event_time FROM events
