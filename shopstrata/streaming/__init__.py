"""Structured Streaming implementations of ingestion, cleaning, quality checks and aggregation."""
