-- The starts of the two sliding windows that hold event_time.
[time_bucket(INTERVAL 5 SECOND, event_time), time_bucket(INTERVAL 5 SECOND, event_time) - INTERVAL 5 SECOND]
