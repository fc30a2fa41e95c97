"""Run any job over a store and write its result.

    python -m reelstats.plans JOB STORE OUTPUT [--format parquet|json|csv]
    python -m reelstats.plans --list

JOB is the name of a job function in one of the plans modules (for example
``genre_ranking`` or ``user_rating_sessions``); every function whose first
two parameters are ``spark`` and ``store`` is a job. The result replaces
whatever was at OUTPUT. The exit status is 1 if the job fails.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

MODULES = (
    "core",
    "steps",
    "ingest",
    "quality",
    "activity",
    "catalog_stats",
    "tag_stats",
    "rating_history",
    "unify",
    "changes",
    "campaigns",
    "profiles",
    "segments",
    "approx",
    "graphs",
    "models",
    "backtest",
    "report_job",
    "refresh",
)


def jobs() -> dict[str, Callable]:
    """Every job of the plans modules, by name."""
    found: dict[str, Callable] = {}
    for module_name in MODULES:
        module = importlib.import_module(f"reelstats.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "store"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstats.plans", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("store", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.store and args.output) or args.job not in available:
        parser.error("give a known JOB, a STORE and an OUTPUT (see --list)")
    spark = SparkSession.builder.appName(f"reelstats-{args.job}").getOrCreate()
    try:
        result = available[args.job](spark, args.store)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    except Exception as exc:
        print(f"reelstats.plans: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
