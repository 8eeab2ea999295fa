"""Structured Streaming jobs: weather ingestion, flow screening and the currency bot."""
