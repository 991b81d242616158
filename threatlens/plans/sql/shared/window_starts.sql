-- The starts of the two sliding windows that hold received_at.
[time_bucket(INTERVAL 5 SECOND, received_at), time_bucket(INTERVAL 5 SECOND, received_at) - INTERVAL 5 SECOND]
