"""ledgerlens: PySpark analytics over exported blockchain ledger lines.

The package turns raw comma-separated ledger exports (transactions, blocks,
contracts), a scam registry and daily price quotes into typed tables,
activity and gas reports, contract and miner rankings, scam attribution,
graph measures, approximate summaries, streaming aggregates and price
regressions.  Every job is a composition of DataFrame operations, so Catalyst
plans it and the work is spread over the cluster.

Layout:

* ``functions``  column expressions: field parsing, acceptance rules, periods, units
* ``sources``    readers, the versioned table store and report sinks
* ``operators``  DataFrame-to-DataFrame operators grouped by subject
* ``models``     price feature tables and MLlib regressions
* ``plans``      runnable jobs of ``(spark, data_dir)`` that read the ledger tables
* ``streaming``  Structured Streaming versions of the running aggregates
"""

__version__ = "0.1.0"
