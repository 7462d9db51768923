"""Structured Streaming jobs that keep ledger aggregates current."""
