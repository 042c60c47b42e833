"""Structured Streaming ingestion of raw run files and the reports it keeps current."""
