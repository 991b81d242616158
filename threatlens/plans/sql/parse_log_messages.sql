SELECT partition_no, offset_no, received_at AS processing_time, unnest({{log_fields}}) FROM {{messages}}
