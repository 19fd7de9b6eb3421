"""Structured Streaming jobs: snapshot ingest, live counts and upload predictions."""
