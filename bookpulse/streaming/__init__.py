"""Structured Streaming ingestion of the landed review feed."""
