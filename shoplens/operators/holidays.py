"""Calendar operators: public holidays and per-day holiday flags.

The calendar (``dim_dates``) has one row per day, so after the filters below
it is bounded by the number of days in the range; Spark's size-checked
automatic broadcast picks it up, and no explicit hint is forced on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import rules
from shoplens.schemas import HOLIDAY_MONTH_COLUMNS


def public_holidays(dates: DataFrame, start: dt.date | None = rules.HOLIDAY_START,
                    end: dt.date | None = rules.HOLIDAY_END) -> DataFrame:
    """Distinct ``calendar_dt`` that are weekdays marked non-working.

    ``start`` and ``end`` are inclusive; ``None`` leaves that side open.
    """
    cond = rules.is_public_holiday("day_of_the_week_num", rules.as_boolean("working_day"))
    if start is not None:
        cond = cond & (F.col("calendar_dt") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("calendar_dt") <= F.lit(end))
    return dates.where(cond).select("calendar_dt").distinct()


def holiday_orders(orders: DataFrame, holidays: DataFrame,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Order rows whose ``order_date`` is one of ``holidays``, repeats kept.

    A semi-join, so a repeated calendar day never multiplies orders.  The
    optional range is the holidays' own range, repeated on the orders so the
    Parquet scan can skip row groups outside it.
    """
    if start is not None:
        orders = orders.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        orders = orders.where(F.col("order_date") <= F.lit(end))
    return (orders.join(holidays.withColumnRenamed("calendar_dt", "order_date"),
                        "order_date", "left_semi")
            .select(*orders.columns))


def month_counts(df: DataFrame, date_col: str = "order_date", weight: str | None = None,
                 cast: str = "long"):
    """Twelve zero-filled counts by month of ``date_col``, as aggregate columns."""
    month = F.month(F.col(date_col))
    w = F.col(weight) if weight else F.lit(1)
    return [F.coalesce(F.sum(F.when(month == m, w).otherwise(0)), F.lit(0)).cast(cast).alias(name)
            for m, name in enumerate(HOLIDAY_MONTH_COLUMNS, start=1)]


def calendar_flags(dates: DataFrame) -> DataFrame:
    """One row per ``calendar_dt`` with both holiday flags.

    ``working_day_flag``: the scorecard's default rule, false only when the
    day's row says ``working_day`` false.  ``public_holiday_flag``: a weekday
    marked non-working.  Repeated identical rows collapse.
    """
    working = rules.as_boolean("working_day")
    return (dates.groupBy("calendar_dt").agg(
        (~F.bool_or(F.coalesce(~working, F.lit(False)))).alias("working_day_flag"),
        F.bool_or(rules.is_public_holiday("day_of_the_week_num", working))
        .alias("public_holiday_flag")))
