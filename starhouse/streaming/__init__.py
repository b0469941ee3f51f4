"""Streaming ingestion of raw deliveries (Structured Streaming)."""
