SELECT make_timestamp(epoch_us(max(received_at))) FROM log_messages
