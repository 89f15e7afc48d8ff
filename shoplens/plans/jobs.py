"""Runnable jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result DataFrame without
running it.  The folder holds the accumulated feeds (``feed_orders``,
``feed_reviews``, ``feed_shipment_deliveries``, one row per delivered CSV line
with its ``received_at``) and the dimensions (``dim_products``, ``dim_dates``).
Report parameters keep the reports' defaults; ``ingestion_date`` defaults to
the current UTC date, resolved once per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import rules
from shoplens.operators import holidays, orders as order_ops, quality, reviews as review_ops
from shoplens.operators import shipments as ship_ops
from shoplens.operators.dedup import latest_per_key
from shoplens.operators.pairs import order_shipment_pairs
from shoplens.plans import business, checks, history, reports

ORDERS, REVIEWS, SHIPMENTS = "feed_orders", "feed_reviews", "feed_shipment_deliveries"
PRODUCTS, DATES = "dim_products", "dim_dates"

BACKFILL_FIRST = dt.date(2022, 8, 1)
BACKFILL_LAST = dt.date(2022, 9, 5)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_date() -> dt.date:
    """Today's date in UTC, the default ``ingestion_date``."""
    return dt.datetime.now(dt.timezone.utc).date()


def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


# --- reports -------------------------------------------------------------------

def agg_public_holiday(spark: SparkSession, tables_dir: str,
                       ingestion_date: dt.date | None = None) -> DataFrame:
    """Daily snapshot row: orders placed on public holidays in 2021, by month of the order
    date."""
    orders, dates = _t(spark, tables_dir, ORDERS, DATES)
    return reports.agg_public_holiday(orders, dates, ingestion_date or run_date())


def agg_public_holiday_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday orders by month for every calendar year, so years are not pooled."""
    orders, dates = _t(spark, tables_dir, ORDERS, DATES)
    return reports.agg_public_holiday_by_year(orders, dates)


def agg_shipments(spark: SparkSession, tables_dir: str,
                  ingestion_date: dt.date | None = None) -> DataFrame:
    """Daily snapshot row: late shipments and undelivered items whose order is 15 days old
    on 2022-09-05; no row without shipment-order pairs."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return reports.agg_shipments(orders, shipments, ingestion_date or run_date())


def agg_shipments_at_least(spark: SparkSession, tables_dir: str,
                           ingestion_date: dt.date | None = None) -> DataFrame:
    """The shipments snapshot counting undelivered items at least (not exactly) 15 days old."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return reports.agg_shipments(orders, shipments, ingestion_date or run_date(), at_least=True)


def agg_shipments_backfill(spark: SparkSession, tables_dir: str,
                           first: dt.date = BACKFILL_FIRST,
                           last: dt.date = BACKFILL_LAST) -> DataFrame:
    """The shipments snapshot for each as-of day of a past range, as catch-up runs would
    have stored it."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return reports.agg_shipments_backfill(orders, shipments, first, last)


def best_performing_product(spark: SparkSession, tables_dir: str,
                            ingestion_date: dt.date | None = None,
                            holiday_rule: str = "working_day") -> DataFrame:
    """Daily scorecard of the most-reviewed product; raises if a dimension repeats its key
    or day."""
    r, o, s, p, d = _t(spark, tables_dir, REVIEWS, ORDERS, SHIPMENTS, PRODUCTS, DATES)
    return reports.best_performing_product(r, o, s, p, d, ingestion_date or run_date(),
                                           holiday_rule=holiday_rule)


def best_performing_product_holiday_rule(spark: SparkSession, tables_dir: str,
                                         ingestion_date: dt.date | None = None) -> DataFrame:
    """The scorecard with its holiday flag following the public-holiday rule."""
    return best_performing_product(spark, tables_dir, ingestion_date, "public_holiday")


def product_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard for every reviewed product at once."""
    r, o, s, p, d = _t(spark, tables_dir, REVIEWS, ORDERS, SHIPMENTS, PRODUCTS, DATES)
    return reports.product_scorecards(r, o, s, p, d)


# --- parts of the reports ----------------------------------------------------------

def shipment_status(spark: SparkSession, tables_dir: str,
                    as_of_date: dt.date = rules.AS_OF_DATE) -> DataFrame:
    """Every shipment-order pair with its late and undelivered flags."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    pairs = order_shipment_pairs(orders, shipments)
    return pairs.select(
        "shipment_id", "order_id", "order_date", "shipment_date", "delivery_date",
        rules.is_late().alias("is_late"), rules.is_undelivered(as_of_date).alias("is_undelivered"))


def public_holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2021 public holidays: weekdays the calendar marks non-working."""
    (dates,) = _t(spark, tables_dir, DATES)
    return holidays.public_holidays(dates)


def holiday_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows placed on a 2021 public holiday, all columns, repeats kept."""
    orders, dates = _t(spark, tables_dir, ORDERS, DATES)
    return holidays.holiday_orders(orders, holidays.public_holidays(dates),
                                   rules.HOLIDAY_START, rules.HOLIDAY_END)


def review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per product and listed name (a product listed twice gives two rows)."""
    reviews, products = _t(spark, tables_dir, REVIEWS, PRODUCTS)
    return review_ops.review_counts_by_name(reviews, products)


def most_reviewed_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the most reviews, lowest id on ties, with its smallest listed name."""
    reviews, products = _t(spark, tables_dir, REVIEWS, PRODUCTS)
    return reports.most_reviewed_product(reviews, products)


def orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows (not units) per product and order date."""
    (orders,) = _t(spark, tables_dir, ORDERS)
    return order_ops.orders_per_day(orders)


def most_ordered_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-reviewed product's busiest order day, its row count and holiday flag."""
    reviews, orders, dates = _t(spark, tables_dir, REVIEWS, ORDERS, DATES)
    return reports.most_ordered_day(reviews, orders, dates)


def star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, points, star counts and exactly rounded star shares."""
    (reviews,) = _t(spark, tables_dir, REVIEWS)
    return reports.star_distribution(reviews)


def shipment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: shipment-order pairs, late pairs and the early and late shares."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return ship_ops.shipment_shares(orders, shipments)


# --- data quality --------------------------------------------------------------------

def orphan_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment rows whose order never appears in the orders feed; the reports drop them
    silently."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return ship_ops.orphan_shipments(shipments, orders)


def orders_without_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders no shipment row names, with their row count and latest order date."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return order_ops.orders_without_shipments(orders, shipments)


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys listed more than once; they would split counts or duplicate the
    scorecard."""
    products, dates = _t(spark, tables_dir, PRODUCTS, DATES)
    return checks.dimension_key_check(products, dates)


def product_name_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows whose name the scorecard table could not store (missing or over 50
    characters)."""
    (products,) = _t(spark, tables_dir, PRODUCTS)
    return quality.name_violations(products)


def review_score_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review scores outside 1 to 5 per product; they inflate denominators without entering
    a star bucket."""
    (reviews,) = _t(spark, tables_dir, REVIEWS)
    return review_ops.out_of_range_scores(reviews)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column, in the order and shipment
    feeds."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return checks.exact_duplicate_rows(orders, shipments)


def date_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment-order pairs whose dates contradict each other or the order date, per
    anomaly."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return ship_ops.date_anomalies(orders, shipments)


def shipping_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per whole-day lag from order to shipment and from shipment to delivery."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    return ship_ops.lag_distribution(orders, shipments)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard rows of every product checked as candidate report rows."""
    return checks.scorecard_violations(product_scorecards(spark, tables_dir))


def customer_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, repeat orders and their share per customer, each order counted once in its
    latest delivered state."""
    current = latest_per_key(read_table(spark, tables_dir, ORDERS), "order_id")
    repeats = F.col("num_orders") - 1
    return (current.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("num_orders"), F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
            .select("customer_id", "num_orders", repeats.alias("repeat_orders"),
                    rules.pct(repeats, F.col("num_orders")).alias("pct_repeat_orders"),
                    "first_order_date", "last_order_date"))


def product_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per product and month of the order date, each order in its
    latest delivered state."""
    current = latest_per_key(read_table(spark, tables_dir, ORDERS), "order_id")
    return (current.groupBy("product_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("quantity").alias("units"),
                 F.sum("total_price").alias("revenue"),
                 F.count_if(F.col("total_price").isNull()).alias("unpriced_orders")))


def order_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current order with the state of its current shipments, zero counts without any."""
    orders, shipments = _t(spark, tables_dir, ORDERS, SHIPMENTS)
    current = latest_per_key(orders, "order_id").select("order_id", "customer_id", "product_id", "order_date")
    # Per order and shipment date first, so an order with many shipments joins as few rows.
    sent = (latest_per_key(shipments, "shipment_id").groupBy("order_id", "shipment_date")
            .agg(F.count(F.lit(1)).alias("n"), F.count("delivery_date").alias("delivered"),
                 F.max("delivery_date").alias("last_delivery")))
    late = F.datediff("shipment_date", "order_date") >= rules.LATE_DAYS
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return (current.join(sent, "order_id", "left")
            .groupBy(*current.columns)
            .agg(total("n").alias("shipments"),
                 total(F.when(F.col("shipment_date").isNotNull(), F.col("n"))).alias("shipped"),
                 total("delivered").alias("delivered"),
                 total(F.when(late, F.col("n"))).alias("shipped_late"),
                 F.min("shipment_date").alias("first_shipment_date"),
                 F.max("last_delivery").alias("last_delivery_date")))


def customer_retention_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who came back in each month after their first order, by the month they were won."""
    return business.customer_retention_by_month(*_t(spark, tables_dir, ORDERS, DATES))


def daily_business_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per calendar day with sales, active customers, parcels and reviews."""
    return business.daily_business_overview(*_t(spark, tables_dir, ORDERS, REVIEWS, SHIPMENTS, DATES))


# --- deliveries over time --------------------------------------------------------

def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed, unchanged and surplus records of every landed file, so that a re-sent or
    partial delivery is noticed."""
    return history.delivery_audit(*_t(spark, tables_dir, ORDERS, REVIEWS, SHIPMENTS))


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order and shipment, with the time in which it was current."""
    return history.fact_history(*_t(spark, tables_dir, ORDERS, SHIPMENTS))


def reports_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily reports' figures as known at the end of every past day, to explain figures
    that later deliveries changed."""
    return history.reports_as_known(*_t(spark, tables_dir, ORDERS, REVIEWS, SHIPMENTS, DATES))


JOBS = (
    "agg_public_holiday", "agg_public_holiday_by_year", "agg_shipments",
    "agg_shipments_at_least", "agg_shipments_backfill", "best_performing_product",
    "best_performing_product_holiday_rule", "product_scorecards", "shipment_status",
    "public_holiday_calendar", "holiday_orders", "review_counts", "most_reviewed_product",
    "orders_per_day", "most_ordered_day", "star_distribution", "shipment_shares",
    "orphan_shipments", "orders_without_shipments", "dimension_key_check",
    "product_name_violations", "review_score_out_of_range", "exact_duplicate_rows",
    "date_order_anomalies", "shipping_lag_distribution", "constraint_violations",
    "customer_order_frequency", "product_sales_by_month", "order_fulfilment",
    "delivery_audit", "fact_history", "reports_as_known",
    "customer_retention_by_month", "daily_business_overview",
)
