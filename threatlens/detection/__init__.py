"""Model-based and signature-based threat detection."""
