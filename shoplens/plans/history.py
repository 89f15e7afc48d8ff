"""What each delivery changed, and what was known on each past day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import rules
from shoplens.operators import holidays, reviews as review_ops
from shoplens.operators.versions import record_states, record_versions


def delivery_audit(orders: DataFrame, reviews: DataFrame, shipments: DataFrame) -> DataFrame:
    """New, changed, unchanged and surplus records of every feed file.

    A record is new in the first file that holds it.  Later it is compared with
    its row in the latest earlier file.  Rows beyond one for each record are
    surplus.  Reviews have no key, so each of their rows is new.
    """
    count = lambda condition: F.count_if(condition).alias("n")
    parts = []
    for table, rows, key in (("feed_orders", orders, "order_id"),
                             ("feed_shipment_deliveries", shipments, "shipment_id")):
        new = F.col("before").isNull()
        same = F.col("before").eqNullSafe(F.col("state"))
        parts.append(record_states(rows, key).groupBy("received_at").agg(
            F.sum("num_rows").alias("file_rows"), count(new).alias("new_records"),
            count(~new & ~same).alias("changed_records"), count(same).alias("unchanged_records"),
            F.sum(F.col("num_rows") - 1).alias("surplus_rows")).select(F.lit(table).alias("table_name"), "*"))
    none = F.lit(0).cast("long")
    parts.append(reviews.groupBy("received_at").agg(F.count(F.lit(1)).alias("file_rows")).select(
        F.lit("feed_reviews").alias("table_name"), "received_at", "file_rows", F.col("file_rows").alias("new_records"),
        none.alias("changed_records"), none.alias("unchanged_records"), none.alias("surplus_rows")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fact_history(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every version of each order and shipment, with the time in which it was current."""
    parts = [record_versions(rows, key).select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "*")
             for table, rows, key in (("fact_orders", orders, "order_id"),
                                      ("fact_shipment_deliveries", shipments, "shipment_id"))]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.select("table_name", "record_id", "version", "valid_from", "valid_to",
                       *[c for c in orders.columns if c != "received_at"], "shipment_date", "delivery_date")


def facts_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rows of ``fact_history`` that were current at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _known_days(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Versions with the first day at whose end they were known, and the first at whose end they no longer were."""
    days = record_versions(rows, key).select(
        *columns, rules.utc_date("valid_from").alias("known"), rules.utc_date("valid_to").alias("replaced"))
    return days.where("replaced is null or replaced > known")


def _changes(rows: DataFrame, figure: str) -> DataFrame:
    """``day`` and the change in ``figure`` that comes with rows ``known, replaced, n``."""
    change = F.explode(F.array(F.struct(F.col("known").alias("day"), F.col("n").alias(figure)),
                               F.struct(F.col("replaced").alias("day"), (-F.col("n")).alias(figure))))
    return rows.select(change.alias("change")).select("change.*").where("day is not null")


def reports_as_known(orders: DataFrame, reviews: DataFrame, shipments: DataFrame, dates: DataFrame,
                     late_days: int = rules.LATE_DAYS, age_days: int = rules.UNDELIVERED_AGE_DAYS,
                     start: dt.date = rules.HOLIDAY_START, end: dt.date = rules.HOLIDAY_END) -> DataFrame:
    """The daily reports' figures as each past day's run would have given them.

    One row for each day on which a file landed, from the files landed until its
    end.  No day is computed on its own: each version of a record adds to a
    figure on the day it becomes known and takes it back when it is replaced, so
    the figures are running sums over at most one row a day.
    """
    order_days = _known_days(orders, "order_id", "order_id", "order_date")
    # Shipments of an order that look alike are joined as one row.
    sent = (_known_days(shipments, "shipment_id", "order_id", "shipment_date", "delivery_date")
            .groupBy("order_id", "shipment_date", "delivery_date", "known", "replaced")
            .agg(F.count(F.lit(1)).alias("n")))
    o, s = order_days.alias("o"), sent.alias("s")
    pairs = o.join(s, "order_id").select(
        "order_date", "shipment_date", "delivery_date", "n", F.greatest("o.known", "s.known").alias("known"),
        F.least("o.replaced", "s.replaced").alias("replaced")).where("replaced is null or replaced > known")
    late = _changes(pairs.where(rules.is_late(late_days=late_days)), "late")
    # A run on day d looks at orders that are age_days old on the day before.
    due = F.date_add("order_date", age_days + 1)
    undelivered = (pairs.where(F.col("shipment_date").isNull() & F.col("delivery_date").isNull())
                   .where((due >= F.col("known")) & (F.col("replaced").isNull() | (due < F.col("replaced"))))
                   .select(due.alias("day"), F.col("n").alias("undelivered")))
    held = _changes(holidays.holiday_orders(order_days.withColumn("n", F.lit(1)),
                                            holidays.public_holidays(dates, start, end), start, end), "holiday")
    daily = (late.unionByName(undelivered, allowMissingColumns=True).unionByName(held, allowMissingColumns=True)
             .groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("late", "undelivered", "holiday")]))

    scores = reviews.groupBy("product_id", rules.utc_date("received_at").alias("received_at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("review").alias("points"))
    leaders = review_ops.leaders_over_time(scores.drop("points")).withColumnRenamed("received_at", "day")
    landed = [feed.select(rules.utc_date("received_at").alias("day")).distinct() for feed in (orders, reviews, shipments)]
    days = landed[0].union(landed[1]).union(landed[2]).distinct()
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long")
    report = days.join(daily, "day", "left").join(leaders, "day", "left").select(
        F.col("day").alias("ingestion_date"), running("late").alias("tt_late_shipments"),
        F.coalesce("undelivered", F.lit(0)).cast("long").alias("tt_undelivered_items"),
        running("holiday").alias("tt_holiday_orders"),
        F.last("product_id", ignorenulls=True).over(so_far).alias("product_id"))
    points = (report.select("ingestion_date", "product_id").join(scores, "product_id")
              .where("received_at <= ingestion_date").groupBy("ingestion_date")
              .agg(F.sum("points").alias("tt_review_points")))
    return report.join(points, "ingestion_date", "left")
