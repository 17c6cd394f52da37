"""Command line: run a job on a folder of raw extracts.

    python -m marketflow list
    python -m marketflow run refresh_warehouse /data/marketplace/2018-10
    python -m marketflow run sales_by_category /data/marketplace/2018-10 --show 20
    python -m marketflow run seller_scorecard /data/marketplace/2018-10 --output /reports/scorecard

The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from marketflow import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder holding <table>.parquet for the nine raw extracts")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"marketflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
