"""Structured Streaming jobs: keyed encounter ingest and live readmission labels."""
