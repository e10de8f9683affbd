"""Command line: run the standard reports or any batch job.

    python -m flightdeck reports --legs PATH --passengers PATH --out DIR [--refresh]
    python -m flightdeck job NAME --tables DIR --out DIR [--format parquet|csv]

``reports`` reads raw legs and passengers (Parquet, or CSV when the path ends
in .csv), validates and converts them once, and saves the five standard
reports under DIR, reusing those already saved with equal parameters.
``job`` runs one job of :mod:`flightdeck.jobs` over a folder holding
flight_legs.parquet, passengers.parquet and leg_arrivals.parquet and writes
its result. Submit with ``spark-submit -m flightdeck`` or run with a local
PySpark installation; the session's settings come from the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from flightdeck import jobs
from flightdeck.plans import pipeline
from flightdeck.sources.tables import read_raw, typed_legs, typed_passengers


def _job_names() -> list[str]:
    return sorted(
        name
        for name in jobs.__all__
        if callable(getattr(jobs, name, None))
        and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
        and not name.startswith("legs_and_")
        and name != "all_legs"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightdeck")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="save the five standard reports")
    rep.add_argument("--legs", required=True)
    rep.add_argument("--passengers", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--refresh", action="store_true", help="recompute even saved reports")
    job = sub.add_parser("job", help="run one batch job over a folder of tables")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    # Batch runs need no web UI; it stays off unless the environment turns it on.
    spark = (
        SparkSession.builder.appName("flightdeck")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "reports":
        legs = typed_legs(read_raw(spark, args.legs))
        people = typed_passengers(read_raw(spark, args.passengers))
        pipeline.run_reports(legs, people, args.out, refresh=args.refresh).show(truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.tables)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
