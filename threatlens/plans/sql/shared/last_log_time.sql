SELECT max(received_at) FROM {{logs}}
