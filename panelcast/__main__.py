"""Run a named job over a source folder and write its result.

    python -m panelcast training_dataset /data/feed /data/out/training --format csv
    python -m panelcast --list

The session must name a shared ``spark.checkpoint.dir`` (for example with
``--conf spark.checkpoint.dir=...`` in spark-submit); snapshots and job tables live there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from panelcast.plans import jobs
from panelcast.session import build_session
from panelcast.sources import csv_sink


def available_jobs() -> dict:
    """Functions of :mod:`panelcast.plans.jobs` taking (spark, source_dir) to a DataFrame."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters) == ["spark", "source_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet sources")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.job and args.source_dir and args.output) or args.job not in registry:
        parser.error("give a known job, a source folder and an output path")
    spark = build_session()
    result = registry[args.job](spark, args.source_dir)
    if args.format == "csv":
        csv_sink.write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
