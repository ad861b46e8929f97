"""Command line: run or resume the daily job, or land archives.

    python -m immostat daily --source PATH --warehouse PATH --run-date 2025-11-20 [--run-ts ...]
    python -m immostat land-archives --archives PATH --zone PATH --run-date 2025-11-20

On a cluster, ship the package and submit this file:
``spark-submit --py-files immostat.zip immostat/__main__.py daily ...``. The
Spark session comes from the environment: master, checkpoint folder and other
settings are those of spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from immostat.config import TARGET_DEPARTMENTS, RunParams


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="immostat", description="Property-sale price analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily", help="run (or resume) the daily job for one run date")
    d.add_argument("--source", required=True, help="delimited sales file or folder ('|' or ',')")
    d.add_argument("--warehouse", required=True, help="root of the stored tables, raw zone, reports and journal")
    d.add_argument("--run-date", required=True, help="YYYY-MM-DD; labels the statistics and the raw zone year")
    d.add_argument("--run-ts", help="audit timestamp of every row written (default: run date at 06:00)")
    d.add_argument("--departments", default=",".join(TARGET_DEPARTMENTS), help="comma-separated departments to land")
    d.add_argument("--stop-after", choices=["land", "publish", "ranking_report", "trend_analysis"])

    a = sub.add_parser("land-archives", help="land a folder of ZIP archives into a raw zone")
    a.add_argument("--archives", required=True, help="folder holding .zip files")
    a.add_argument("--zone", required=True, help="raw zone root")
    a.add_argument("--run-date", required=True)
    a.add_argument("--departments", default=",".join(TARGET_DEPARTMENTS))
    return p


def main(argv: list[str] | None = None, spark=None) -> dict:
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"immostat-{args.command}").getOrCreate()
    departments = tuple(d.strip() for d in args.departments.split(",") if d.strip())
    if args.command == "daily":
        from immostat.plans.daily import Warehouse, daily_run

        run = RunParams.of(args.run_date, args.run_ts, departments)
        result = daily_run(spark, args.source, Warehouse(args.warehouse), run, stop_after=args.stop_after)
        out = {"ran": result.ran, "skipped": result.skipped, "details": result.details}
    else:
        from immostat.plans.landing import land_archives
        from immostat.sources.archives import archive_files

        run = RunParams.of(args.run_date, None, departments)
        landed = land_archives(archive_files(spark, args.archives), args.zone, run)
        # The reasons stay in the table that the landing wrote: there may be very many.
        out = {"lines": landed.n_lines, "landing": landed.landing, "rejected": landed.rejected.count()}
    print(json.dumps(out, default=str))
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
