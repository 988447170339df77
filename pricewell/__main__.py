"""Command line: run a load or rebuild the marts.

    python -m pricewell load  --feed PATH --warehouse PATH [--mirror PATH] [--format parquet|csv]
    python -m pricewell marts --warehouse PATH

``load`` runs a full refresh when FULL_REFRESH is '1', 'true' or 'yes' (any
letter case) and an incremental load otherwise, then prints the load counts.
A failed run exits non-zero and leaves the stored tables as they were.
``marts`` publishes the staging view and replaces the monthly-average mart.
"""

from __future__ import annotations

import argparse
import os
import sys

from pricewell.plans.jobs import build_marts
from pricewell.plans.load import full_refresh_load, full_refresh_requested, incremental_load
from pricewell.session import build_session
from pricewell.sources.feed import load_raw_feed
from pricewell.sources.warehouse import Mirror, Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricewell")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="full refresh or incremental load from a landed feed")
    load.add_argument("--feed", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--mirror")
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    marts = sub.add_parser("marts", help="publish the staging view and rebuild the monthly mart")
    marts.add_argument("--warehouse", required=True)
    parser.add_argument("--master", default=os.environ.get("SPARK_MASTER", "local[*]"))
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "load":
        raw = load_raw_feed(spark, args.feed, fmt=args.format)
        mirror = Mirror(spark, args.mirror) if args.mirror else None
        if full_refresh_requested(os.environ.get("FULL_REFRESH")):
            result = full_refresh_load(spark, raw, warehouse, mirror)
        else:
            result = incremental_load(spark, raw, warehouse, mirror)
        result.counts.show(50, truncate=False)
    else:
        build_marts(spark, warehouse).groupBy("year").count().orderBy("year").show(100)
    return 0


if __name__ == "__main__":
    sys.exit(main())
