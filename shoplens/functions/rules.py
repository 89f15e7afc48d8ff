"""Business rules as Column expressions.

Each rule returns a plain ``Column`` so it stays inside whole-stage codegen and
can be combined with any projection, filter or aggregate.  Rules that meet a
NULL date give ``False``, never NULL, so they can be counted directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the daily reports.
LATE_DAYS = 6
UNDELIVERED_AGE_DAYS = 15
AS_OF_DATE = dt.date(2022, 9, 5)
HOLIDAY_START = dt.date(2021, 1, 1)
HOLIDAY_END = dt.date(2021, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def is_late(order_date: Column | str = "order_date",
            shipment_date: Column | str = "shipment_date",
            delivery_date: Column | str = "delivery_date",
            late_days: int = LATE_DAYS) -> Column:
    """Shipped at least ``late_days`` after the order and not delivered.

    A slow shipment stops being late once it is delivered.
    """
    return F.coalesce(
        _col(delivery_date).isNull()
        & _col(shipment_date).isNotNull()
        & (days_between(shipment_date, order_date) >= F.lit(late_days)),
        F.lit(False))


def is_undelivered(as_of_date: dt.date | Column = AS_OF_DATE,
                   order_date: Column | str = "order_date",
                   shipment_date: Column | str = "shipment_date",
                   delivery_date: Column | str = "delivery_date",
                   age_days: int = UNDELIVERED_AGE_DAYS,
                   at_least: bool = False) -> Column:
    """Neither shipped nor delivered, with the order ``age_days`` old on
    ``as_of_date`` (exactly, or at least when ``at_least``)."""
    as_of = as_of_date if isinstance(as_of_date, Column) else F.lit(as_of_date)
    age = days_between(as_of, order_date)
    age_test = age >= F.lit(age_days) if at_least else age == F.lit(age_days)
    return F.coalesce(
        _col(shipment_date).isNull() & _col(delivery_date).isNull() & age_test,
        F.lit(False))


def is_public_holiday(day_of_week: Column | str = "day_of_the_week_num",
                      working_day: Column | str = "working_day") -> Column:
    """A weekday (ISO 1 to 5) the calendar marks as non-working.

    A NULL ``working_day`` is unknown, not a holiday.
    """
    return F.coalesce(_col(day_of_week).between(1, 5) & ~_col(working_day), F.lit(False))


def working_day_flag(working_day: Column | str = "working_day") -> Column:
    """The scorecard's default holiday flag: false only when ``working_day``
    is false, true otherwise (NULL included)."""
    return F.coalesce(_col(working_day), F.lit(True))


def as_boolean(value: Column | str) -> Column:
    """Calendar flags arrive as booleans or as the text 'true'/'false'."""
    return _col(value).cast("boolean")


def pct(part: Column | str, total: Column | str) -> Column:
    """``part * 100 / total`` rounded to two places, halves away from zero.

    Computed exactly in integers, ``(part * 20000 + total) div (2 * total)``
    hundredths, so large counts never suffer double rounding.  A zero or NULL
    total gives NULL.  Valid for non-negative parts.
    """
    p, t = _col(part).cast("long"), _col(total).cast("long")
    hundredths = F.call_function("div", p * F.lit(20000) + t, t * F.lit(2))
    return F.when(t > 0, hundredths.cast("double") / F.lit(100.0))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


INT_MIN, INT_MAX = -2147483648, 2147483647


def checked_int(value: Column | str, what: str) -> Column:
    """Cast a count to INT, failing the job instead of wrapping or nulling
    when it falls outside the 32-bit range the report tables declare."""
    v = _col(value)
    return F.when(v.isNull() | v.between(INT_MIN, INT_MAX), v.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit in INT: "), v.cast("string"))))
