"""Publishing, decoding, validating and auditing the raw log feeds."""
