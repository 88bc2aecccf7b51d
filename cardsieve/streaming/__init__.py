"""Structured Streaming jobs for real-time screening, monitoring, and ingestion of CSV deliveries."""
