"""Run one ledger job from the command line.

    python -m ledgerlens JOB DATA_DIR [--out FOLDER] [--format parquet|csv] [--show N]

JOB is any job name of ``ledgerlens.plans`` or ``ledgerlens.streaming``
(``python -m ledgerlens --list`` prints them).  The result is shown, or saved
under ``--out`` as a new folder (the command refuses to write into an
existing one).
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens.plans import address_book, analytics, batch, incremental, ingest, investigations, pricing, reports
from ledgerlens.session import build_session
from ledgerlens.streaming import jobs as streaming

MODULES = (batch, reports, ingest, incremental, pricing, analytics, investigations, address_book, streaming)


def available_jobs() -> dict:
    """Every public function of the job modules taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder to save the result into (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not saving")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(app_name=f"ledgerlens-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
