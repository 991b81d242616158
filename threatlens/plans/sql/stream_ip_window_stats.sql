SELECT * FROM {{message_window_stats}}
