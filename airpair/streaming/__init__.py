"""Structured Streaming jobs: the per-batch ETL, raw archive, window upserts, level alerts and de-duplication."""
