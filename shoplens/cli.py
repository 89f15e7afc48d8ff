"""Command line for scheduled runs (``python -m shoplens`` or ``spark-submit``).

    shoplens daily-refresh --landing URI --warehouse URI --dims DIR [--date D]
    shoplens incremental-refresh --landing URI --warehouse URI --dims DIR
                                 --checkpoints URI [--date D]
    shoplens backfill-shipments --warehouse URI --first D --last D
    shoplens job NAME --tables DIR [--output URI]

``--dims`` is a folder holding ``dim_products.parquet`` and
``dim_dates.parquet``.  For ``incremental-refresh``, ``--landing`` holds one
subfolder per feed (``orders``, ``reviews``, ``shipment_deliveries``).  A job's
result is written as Parquet to ``--output``; without it, its first rows are
shown.  ``--register`` makes the stored tables known to SQL under their names.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import sys

from pyspark.sql import functions as F

from shoplens.plans import jobs, refresh
from shoplens.plans.warehouse import Warehouse
from shoplens.session import build_session

FEED_FOLDERS = {"orders": "fact_orders", "reviews": "fact_reviews",
                "shipment_deliveries": "fact_shipment_deliveries"}


SHOWN_ROWS = 50


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shoplens", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily-refresh", "incremental-refresh"):
        c = sub.add_parser(name)
        c.add_argument("--landing", required=True)
        c.add_argument("--warehouse", required=True)
        c.add_argument("--dims", required=True)
        c.add_argument("--date", type=_date, default=jobs.run_date())
        c.add_argument("--on-conflict", choices=("error", "update"),
                       default="error" if name == "daily-refresh" else "update")
        if name == "daily-refresh":
            c.add_argument("--feeds", nargs=3, default=refresh.schemas.REQUIRED_FEEDS,
                           choices=tuple(refresh.schemas.FEED_FILES), help="names of the three feed files")
            c.add_argument("--register", action="store_true",
                           help="make the stored tables known to SQL")
            c.add_argument("--anonymous", action="store_true",
                           help="read a public object-store bucket without credentials")
        else:
            c.add_argument("--checkpoints", required=True)
            c.add_argument("--max-files-per-trigger", type=int, default=None)
    b = sub.add_parser("backfill-shipments")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--first", type=_date, required=True)
    b.add_argument("--last", type=_date, required=True)
    j = sub.add_parser("job")
    j.add_argument("name", choices=jobs.JOBS)
    j.add_argument("--tables", required=True)
    j.add_argument("--output", default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session("shoplens")
    if args.command == "job":
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(SHOWN_ROWS, truncate=False)
            print(f"At most {SHOWN_ROWS} rows are shown; --output stores all of them.")
        return 0
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "backfill-shipments":
        orders = warehouse.read("fact_orders", refresh.schemas.FACT_ORDERS)
        shipments = warehouse.read("fact_shipment_deliveries", refresh.schemas.FACT_SHIPMENTS)
        days = (args.last - args.first).days + 1
        refresh.backfill_shipments(warehouse, orders, shipments, args.first, args.last).show(days)
        return 0
    products = jobs.read_table(spark, args.dims, jobs.PRODUCTS)
    dates = jobs.read_table(spark, args.dims, jobs.DATES)
    settings = refresh.ReportSettings(ingestion_date=args.date, on_conflict=args.on_conflict)
    if args.command == "daily-refresh":
        settings = dataclasses.replace(settings, required_feeds=tuple(args.feeds))
        refresh.daily_refresh(spark, args.landing, warehouse, products, dates, settings,
                              anonymous=args.anonymous).show(truncate=False)
        if args.register:
            refresh.register_tables(warehouse)
        return 0
    from shoplens.streaming import incremental

    landings = {table: f"{args.landing.rstrip('/')}/{folder}"
                for folder, table in FEED_FOLDERS.items()}
    incremental.refresh_incrementally(spark, landings, warehouse, products, dates, settings,
                                      args.checkpoints,
                                      max_files_per_trigger=args.max_files_per_trigger)
    for name in refresh.REPORT_TABLES:
        contract = refresh.schemas.REPORT_CONTRACTS[name]
        (warehouse.read(f"{refresh.ANALYTICS}.{name}", contract.schema)
         .where(F.col("ingestion_date") == F.lit(args.date)).show(truncate=False))
    return 0


if __name__ == "__main__":
    sys.exit(main())
