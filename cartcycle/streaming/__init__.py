"""Structured Streaming ingest of the invoice topic into the raw table."""
