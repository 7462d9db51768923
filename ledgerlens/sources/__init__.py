"""Readers of ledger lines, the registry and prices; the versioned store and sinks."""
