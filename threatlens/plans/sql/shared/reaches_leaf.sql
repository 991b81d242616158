response_size > size_above AND response_size <= size_to
AND latency_ms > latency_above AND latency_ms <= latency_to
AND is_error > error_above AND is_error <= error_to
