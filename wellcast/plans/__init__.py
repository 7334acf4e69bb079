"""Batch jobs: nightly summary, backfill, ingest, models, maintenance, orchestration."""
