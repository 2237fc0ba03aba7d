"""Structured Streaming ingest of the JSON line feeds."""
