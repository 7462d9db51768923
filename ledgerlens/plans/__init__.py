"""Runnable jobs of ``(spark, data_dir)`` over a folder of ledger tables."""
