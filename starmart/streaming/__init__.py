"""Structured Streaming jobs: event puts to Parquet, CSV ingest and the periodic sensor snapshot."""
