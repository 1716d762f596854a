"""Structured Streaming jobs: continuous statement ingestion and a live monthly series."""
