"""The shop's figures over time: its days and its customers' loyalty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import rules
from shoplens.operators.dedup import latest_per_key

#: A customer counts as active for so many days from an order on.
ACTIVE_DAYS = 28


def customer_retention_by_month(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """How many customers came back in each month after that of their first order.

    Orders without a date, or with one that the calendar lacks, are left out.
    """
    calendar = dates.select(F.col("calendar_dt").alias("order_date")).distinct()
    months = (latest_per_key(orders, "order_id").join(calendar, "order_date", "left_semi")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))  # a customer has one row a month
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn(
        "pct_active", rules.pct("active_customers", "cohort_size"))


def _active_changes(orders: DataFrame) -> DataFrame:
    """``day`` and the change in the number of customers with an order in the last ``ACTIVE_DAYS`` days."""
    ordered = orders.where("order_date is not null").select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    ends = F.least(F.date_add("order_date", ACTIVE_DAYS), following)  # the next order counts from its own day on
    return ordered.withColumn("ends", ends).select(F.explode(F.array(
        F.struct(F.col("order_date").alias("day"), F.lit(1).alias("active")),
        F.struct(F.col("ends").alias("day"), F.lit(-1).alias("active")))).alias("change")).select("change.*")


def daily_business_overview(orders: DataFrame, reviews: DataFrame, shipments: DataFrame,
                            dates: DataFrame) -> DataFrame:
    """Sales, active customers, parcels and reviews of each calendar day until the last delivery of a feed.

    Every feed is first reduced to one row a day.  Customers and parcels under
    way are running sums of their daily changes.
    """
    current, sent = latest_per_key(orders, "order_id"), latest_per_key(shipments, "shipment_id")
    one = F.count(F.lit(1))
    per_day = lambda rows, day, **figures: rows.groupBy(F.col(day).alias("day") if isinstance(day, str) else day.alias("day")).agg(
        *[column.alias(name) for name, column in figures.items()])
    travelling = sent.where("shipment_date is not null and (delivery_date is null or delivery_date > shipment_date)")
    landed = rules.utc_date("received_at")
    holiday = rules.is_public_holiday("day_of_the_week_num", rules.as_boolean("working_day"))
    parts = [
        per_day(dates, "calendar_dt", is_public_holiday=F.bool_or(holiday)),
        per_day(current, "order_date", num_orders=one, revenue=F.sum("total_price")),
        per_day(_active_changes(current), "day", active=F.sum("active")),
        per_day(sent, "shipment_date", shipped=one), per_day(sent, "delivery_date", delivered=one),
        per_day(travelling, "shipment_date", moving=one), per_day(travelling, "delivery_date", moving=-one),
        per_day(reviews, landed, num_reviews=one, points=F.sum("review"), landed=F.max(landed)),
        per_day(orders, landed, landed=F.max(landed)), per_day(shipments, landed, landed=F.max(landed))]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    days = days.where("day is not null").groupBy("day").agg(
        F.bool_or("is_public_holiday").alias("is_public_holiday"), F.max("landed").alias("landed"), F.sum("points").alias("points"),
        *map(total, ("num_orders", "revenue", "active", "shipped", "delivered", "moving", "num_reviews")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (days.withColumn("active_customers", F.sum("active").over(so_far))
            .withColumn("under_way", F.sum("moving").over(so_far)).withColumn("landed", F.max("landed").over(later))
            .where("is_public_holiday is not null and landed is not null")
            .select(F.col("day").alias("calendar_dt"), "is_public_holiday", "num_orders", F.col("revenue").cast("double"),
                    "active_customers", "shipped", "delivered", "under_way", "num_reviews",
                    F.try_divide("points", "num_reviews").alias("avg_review")))
