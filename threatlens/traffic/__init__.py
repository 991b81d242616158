"""Traffic statistics and investigative queries over request logs."""
