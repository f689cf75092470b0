"""Structured Streaming jobs: incremental listing upkeep, alerts and running totals."""
