"""Structured Streaming jobs: upload ingest and the daily rollup."""
