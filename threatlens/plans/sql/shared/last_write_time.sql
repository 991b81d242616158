SELECT make_timestamp(epoch_us(max(written_at))) FROM store_writes
