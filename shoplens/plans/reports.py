"""The daily reports and their variants, as DataFrame plans.

Inputs are DataFrames with the fact and dimension columns (extra columns such
as ``received_at`` are ignored); outputs follow the report schemas in
``shoplens.schemas``.  Nothing here writes: ``shoplens.plans.refresh``
validates and stores the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import rules
from shoplens.operators import holidays, orders as order_ops, reviews as review_ops
from shoplens.operators import shipments as ship_ops
from shoplens.operators.pairs import weighted_pairs


class DimensionKeyError(ValueError):
    """A dimension lists the key a report row depends on more than once."""


HOLIDAY_RULES = ("working_day", "public_holiday")


# --- agg_public_holiday ------------------------------------------------------

def agg_public_holiday(orders: DataFrame, dates: DataFrame, ingestion_date: dt.date,
                       start: dt.date = rules.HOLIDAY_START,
                       end: dt.date = rules.HOLIDAY_END) -> DataFrame:
    """Orders placed on public holidays from ``start`` to ``end``, by month.

    Exactly one row: ``ingestion_date`` and twelve INT counts, zero where
    nothing matches.  A range longer than a year pools equal months.  The
    holiday set is a few hundred days at most, so the semi-join is broadcast by
    Spark's size check, and the range filter reaches the orders scan.
    """
    hol = holidays.public_holidays(dates, start, end)
    matched = holidays.holiday_orders(orders.select("order_date"), hol, start, end)
    counts = matched.agg(*holidays.month_counts(matched))
    return counts.select(
        F.lit(ingestion_date).cast("date").alias("ingestion_date"),
        *[rules.checked_int(c, c).alias(c) for c in schemas.HOLIDAY_MONTH_COLUMNS])


def agg_public_holiday_by_year(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Holiday orders by month for every calendar year of ``dates``.

    One row per year present in the calendar, zero-filled.  Orders are first
    reduced to a count per order date (map-side), so the join to the holiday
    days sees at most one row per distinct date.
    """
    hol = holidays.public_holidays(dates, None, None).withColumnRenamed("calendar_dt", "order_date")
    per_day = (orders.where(F.col("order_date").isNotNull())
               .groupBy("order_date").agg(F.count(F.lit(1)).alias("n")))
    matched = per_day.join(hol, "order_date", "inner")
    by_year = (matched.groupBy(F.year("order_date").alias("year"))
               .agg(*holidays.month_counts(matched, weight="n")))
    years = dates.select(F.year("calendar_dt").alias("year")).distinct()
    return years.join(by_year, "year", "left").select(
        F.col("year").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in schemas.HOLIDAY_MONTH_COLUMNS])


# --- agg_shipments -----------------------------------------------------------

def agg_shipments(orders: DataFrame, shipments: DataFrame, ingestion_date: dt.date,
                  as_of_date: dt.date = rules.AS_OF_DATE,
                  late_days: int = rules.LATE_DAYS,
                  age_days: int = rules.UNDELIVERED_AGE_DAYS,
                  at_least: bool = False) -> DataFrame:
    """Late shipments and undelivered items over shipment-order pairs.

    One row, or no row at all when no shipment matches an order (so an
    upsert keeps the day's existing row).  ``at_least`` counts undelivered
    orders at least ``age_days`` old instead of exactly.
    """
    counts = ship_ops.shipment_counts(orders, shipments, as_of_date, late_days, age_days,
                                      at_least)
    return counts.where(F.col("pairs") > 0).select(
        F.lit(ingestion_date).cast("date").alias("ingestion_date"),
        rules.checked_int("late_pairs", "tt_late_shipments").alias("tt_late_shipments"),
        rules.checked_int("undelivered_pairs", "tt_undelivered_items")
        .alias("tt_undelivered_items"))


def agg_shipments_backfill(orders: DataFrame, shipments: DataFrame, first: dt.date,
                           last: dt.date, late_days: int = rules.LATE_DAYS,
                           age_days: int = rules.UNDELIVERED_AGE_DAYS) -> DataFrame:
    """The shipments snapshot for each day ``d`` from ``first`` to ``last``,
    as a run on ``d + 1`` with ``as_of_date = d`` would have stored it.

    One pass over the pairs, counted by order date: the late count does not
    depend on ``d``, and the undelivered count for ``d`` is that of the unshipped
    pairs whose order is dated ``d - age_days``.  Those counts are looked up in a
    map with at most one entry for each day of the range.
    """
    wp = weighted_pairs(orders, shipments)
    unshipped = F.col("shipment_date").isNull() & F.col("delivery_date").isNull()
    by_date = wp.groupBy("order_date").agg(
        F.sum("pairs").alias("pairs"),
        F.sum(F.when(rules.is_late(late_days=late_days), F.col("pairs"))).alias("late_pairs"),
        F.sum(F.when(unshipped, F.col("pairs"))).alias("waiting"))
    age = dt.timedelta(days=age_days)
    in_range = F.col("order_date").between(F.lit(first - age), F.lit(last - age))
    totals = by_date.agg(
        F.sum("pairs").alias("pairs"),
        F.coalesce(F.sum("late_pairs"), F.lit(0)).alias("late_pairs"),
        F.map_from_entries(F.collect_list(F.when(in_range, F.struct("order_date", "waiting"))))
        .alias("waiting"))
    days = totals.where(F.col("pairs") > 0).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of_date"), "late_pairs", "waiting")
    undelivered = F.try_element_at("waiting", F.date_sub("as_of_date", age_days))
    return days.select(
        F.date_add("as_of_date", 1).alias("ingestion_date"),
        rules.checked_int("late_pairs", "tt_late_shipments").alias("tt_late_shipments"),
        rules.checked_int(F.coalesce(undelivered, F.lit(0)), "tt_undelivered_items")
        .alias("tt_undelivered_items"))


# --- best_performing_product -------------------------------------------------

def _flag(holiday_rule: str) -> str:
    if holiday_rule not in HOLIDAY_RULES:
        raise ValueError(f"holiday_rule must be one of {HOLIDAY_RULES}, not {holiday_rule!r}")
    return "working_day_flag" if holiday_rule == "working_day" else "public_holiday_flag"


def product_scorecards(reviews: DataFrame, orders: DataFrame, shipments: DataFrame,
                       products: DataFrame, dates: DataFrame,
                       holiday_rule: str = "working_day",
                       late_days: int = rules.LATE_DAYS) -> DataFrame:
    """The scorecard for every reviewed product at once.

    Every part is an aggregate keyed by ``product_id``, so the joins between
    them reuse one hash partitioning; only the calendar (one row per day) is
    joined on the day, and it is small enough for Spark to broadcast.
    """
    stats = review_ops.with_star_shares(review_ops.review_stats(reviews))
    names = review_ops.product_names(products)
    days = order_ops.busiest_days(orders).drop("order_rows")
    cal = holidays.calendar_flags(dates).select(
        F.col("calendar_dt").alias("most_ordered_day"),
        F.col(_flag(holiday_rule)).alias("is_public_holiday"))
    shares = ship_ops.shipment_shares(orders, shipments, late_days).drop("pairs", "late_pairs")
    joined = (stats.join(names, "product_id", "left")
              .join(days, "product_id", "left")
              .join(cal, "most_ordered_day", "left")
              .join(shares, "product_id", "left"))
    return joined.select(
        "product_id", "product_name", "num_reviews", "most_ordered_day", "is_public_holiday",
        F.col("review_points").alias("tt_review_points"), *schemas.STAR_SHARE_COLUMNS,
        "pct_early_shipments", "pct_late_shipments")


def _winner(reviews: DataFrame):
    stats = review_ops.with_star_shares(review_ops.review_stats(reviews))
    return review_ops.top_product(stats).first()


def best_performing_product(reviews: DataFrame, orders: DataFrame, shipments: DataFrame,
                            products: DataFrame, dates: DataFrame, ingestion_date: dt.date,
                            holiday_rule: str = "working_day",
                            late_days: int = rules.LATE_DAYS,
                            strict_dimensions: bool = True) -> DataFrame:
    """Scorecard of the most-reviewed product (lowest id on ties).

    The winner and its busiest day are resolved first (two one-row actions),
    so every later scan is filtered by literal values that Catalyst pushes to
    Parquet, and the winner's review figures come from the same single pass
    over the reviews that picked it.

    ``holiday_rule='working_day'`` (default) flags the day true unless the
    calendar says ``working_day`` false; ``'public_holiday'`` applies the
    public-holiday rule instead.  No row when there are no reviews, no dated
    orders of the winner, or no calendar row for the day.  With
    ``strict_dimensions``, a winner listed twice in ``products`` or a day
    listed twice in ``dates`` raises ``DimensionKeyError``; without it, the
    smallest name is taken and repeated calendar rows collapse.
    """
    flag = _flag(holiday_rule)
    empty = reviews.sparkSession.createDataFrame([], schemas.BEST_PERFORMING_PRODUCT)
    top = _winner(reviews)
    if top is None:
        return empty
    winner = top["product_id"]
    w_orders = orders.where(F.col("product_id") == F.lit(winner))
    day_row = order_ops.busiest_days(w_orders).first()
    if day_row is None:
        return empty
    day = day_row["most_ordered_day"]
    names = products.where(F.col("product_id") == F.lit(winner)).select("product_id",
                                                                          "product_name")
    day_rows = dates.where(F.col("calendar_dt") == F.lit(day))
    if strict_dimensions:
        _require_single(names, f"dim_products lists product {winner} more than once")
        _require_single(day_rows, f"dim_dates lists {day} more than once")
    # The parts are one-row (or empty) frames; a union of tagged parts and a
    # single aggregate assembles the row without joining them.
    flag_part = holidays.calendar_flags(day_rows).select(
        F.lit("calendar").alias("part"), F.col(flag).alias("flag"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("early"),
        F.lit(None).cast("double").alias("late"))
    name_part = names.select(
        F.lit("name").alias("part"), F.lit(None).cast("boolean").alias("flag"),
        F.col("product_name").alias("name"), F.lit(None).cast("double").alias("early"),
        F.lit(None).cast("double").alias("late"))
    share_part = ship_ops.shipment_shares(w_orders, shipments, late_days).select(
        F.lit("shares").alias("part"), F.lit(None).cast("boolean").alias("flag"),
        F.lit(None).cast("string").alias("name"), F.col("pct_early_shipments").alias("early"),
        F.col("pct_late_shipments").alias("late"))
    part = F.col("part")
    row = flag_part.unionByName(name_part).unionByName(share_part).agg(
        F.count_if(part == "calendar").alias("calendar_rows"),
        F.max(F.when(part == "calendar", F.col("flag"))).alias("is_public_holiday"),
        F.min(F.when(part == "name", F.col("name"))).alias("product_name"),
        F.max(F.when(part == "shares", F.col("early"))).alias("pct_early_shipments"),
        F.max(F.when(part == "shares", F.col("late"))).alias("pct_late_shipments"))
    return row.where(F.col("calendar_rows") > 0).select(
        F.lit(ingestion_date).cast("date").alias("ingestion_date"),
        F.col("product_name"),
        F.lit(day).cast("date").alias("most_ordered_day"),
        F.col("is_public_holiday"),
        rules.checked_int(F.lit(top["review_points"]), "tt_review_points")
        .alias("tt_review_points"),
        *[F.lit(top[c]).cast("double").alias(c) for c in schemas.STAR_SHARE_COLUMNS],
        "pct_early_shipments", "pct_late_shipments")


def _require_single(df: DataFrame, message: str) -> None:
    if df.limit(2).count() > 1:
        raise DimensionKeyError(message)


# --- parts of the scorecard ---------------------------------------------------

def most_reviewed_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The product with the most reviews, its name and ``num_reviews``."""
    top = review_ops.top_product(review_ops.review_stats(reviews)).select("product_id",
                                                                          "num_reviews")
    return (top.join(review_ops.product_names(products), "product_id", "left")
            .select("product_id", "product_name", "num_reviews"))


def most_ordered_day(reviews: DataFrame, orders: DataFrame, dates: DataFrame,
                     holiday_rule: str = "working_day") -> DataFrame:
    """For the most-reviewed product: its busiest order date, the order rows
    that day and the holiday flag (repeated identical calendar rows count once).

    The winner is a one-row frame (a top-1), so the semi-join that narrows the
    orders to it is broadcast with a proven size of one row.
    """
    top = review_ops.top_product(review_ops.review_stats(reviews)).select("product_id")
    w_orders = orders.join(F.broadcast(top), "product_id", "left_semi")
    cal = holidays.calendar_flags(dates).select(
        F.col("calendar_dt").alias("most_ordered_day"),
        F.col(_flag(holiday_rule)).alias("is_public_holiday"))
    return (order_ops.busiest_days(w_orders).join(cal, "most_ordered_day", "inner")
            .select("product_id", "most_ordered_day", "order_rows", "is_public_holiday"))


def star_distribution(reviews: DataFrame) -> DataFrame:
    """Per product: review count, points, star counts and star shares."""
    stats = review_ops.with_star_shares(review_ops.review_stats(reviews))
    return stats.select(
        "product_id", "num_reviews", "review_points", *review_ops.STAR_COUNT_COLUMNS,
        *schemas.STAR_SHARE_COLUMNS)
