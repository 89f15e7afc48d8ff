"""Declared schemas of the feeds, fact tables, staging tables and reports.

Column order matters: report rows bind to their tables by position, so each
report schema lists its columns in the stored order with the key first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DATE, BOOL, TS = T.DateType(), T.BooleanType(), T.TimestampType()
RAW_PRICE = T.DecimalType(38, 18)

# Typed fact tables, as loaded from the daily CSV feeds.
FACT_ORDERS = _struct([
    ("order_id", LONG), ("customer_id", LONG), ("order_date", DATE), ("product_id", LONG),
    ("unit_price", DOUBLE), ("quantity", LONG), ("total_price", DOUBLE)])
FACT_REVIEWS = _struct([("review", LONG), ("product_id", LONG)])
FACT_SHIPMENTS = _struct([
    ("shipment_id", LONG), ("order_id", LONG), ("shipment_date", DATE), ("delivery_date", DATE)])

# Columns of each fact that may never be empty in a feed file.
FACT_REQUIRED = {
    "fact_orders": ("order_id", "customer_id", "product_id", "quantity"),
    "fact_reviews": ("review", "product_id"),
    "fact_shipment_deliveries": ("shipment_id", "order_id"),
}
FACT_SCHEMAS = {
    "fact_orders": FACT_ORDERS,
    "fact_reviews": FACT_REVIEWS,
    "fact_shipment_deliveries": FACT_SHIPMENTS,
}

# Feed file names and the fact table each one loads; some deliveries spell the last one otherwise.
FEED_FILES = {
    "orders.csv": "fact_orders",
    "reviews.csv": "fact_reviews",
    "shipment_deliveries.csv": "fact_shipment_deliveries",
    "shipments_deliveries.csv": "fact_shipment_deliveries",
}
REQUIRED_FEEDS = ("orders.csv", "reviews.csv", "shipment_deliveries.csv")

# Feed rows as delivered, with the landing time of the file that carried them.
RECEIVED_AT = T.StructField("received_at", TS, True)
FEED_SCHEMAS = {
    "fact_orders": T.StructType(FACT_ORDERS.fields + [RECEIVED_AT]),
    "fact_reviews": T.StructType(FACT_REVIEWS.fields + [RECEIVED_AT]),
    "fact_shipment_deliveries": T.StructType(FACT_SHIPMENTS.fields + [RECEIVED_AT]),
}

# Keys used when newer deliveries of a feed replace older rows.
FACT_KEYS = {"fact_orders": "order_id", "fact_shipment_deliveries": "shipment_id"}

# Dimensions supplied by the caller.
DIM_PRODUCTS = _struct([("product_id", LONG), ("product_name", STRING)])
DIM_DATES = _struct([("calendar_dt", DATE), ("day_of_the_week_num", INT), ("working_day", BOOL)])

# Raw staging tables filled by position from the CSV files; dates stay text.
STAGING_ORDERS = _struct([
    ("order_id", LONG), ("customer_id", LONG), ("order_date", STRING), ("product_id", INT),
    ("unit_price", RAW_PRICE), ("quantity", INT), ("total_price", RAW_PRICE)])
STAGING_REVIEWS = _struct([("review_id", LONG), ("product_id", LONG), ("review", STRING)])
STAGING_SHIPMENTS = _struct([
    ("shipment_id", LONG), ("order_id", LONG), ("shipment_date", STRING),
    ("delivery_date", STRING)])
STAGING_SCHEMAS = {
    "orders": STAGING_ORDERS,
    "reviews": STAGING_REVIEWS,
    "shipment_deliveries": STAGING_SHIPMENTS,
}
# Longest text the staging shipment date columns accept.
STAGING_DATE_MAX_CHARS = 200

# Daily report snapshots, ingestion_date first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
HOLIDAY_MONTH_COLUMNS = tuple(f"tt_order_hol_{m}" for m in MONTH_ABBREVIATIONS)
STAR_WORDS = ("one", "two", "three", "four", "five")
STAR_SHARE_COLUMNS = tuple(f"pct_{w}_star_review" for w in STAR_WORDS)

AGG_PUBLIC_HOLIDAY = _struct([("ingestion_date", DATE)] + [(c, INT) for c in HOLIDAY_MONTH_COLUMNS])
AGG_SHIPMENTS = _struct([
    ("ingestion_date", DATE), ("tt_late_shipments", INT), ("tt_undelivered_items", INT)])
BEST_PERFORMING_PRODUCT = _struct(
    [("ingestion_date", DATE), ("product_name", STRING), ("most_ordered_day", DATE),
     ("is_public_holiday", BOOL), ("tt_review_points", INT)]
    + [(c, DOUBLE) for c in STAR_SHARE_COLUMNS]
    + [("pct_early_shipments", DOUBLE), ("pct_late_shipments", DOUBLE)])


@dataclass(frozen=True)
class TableContract:
    """Constraints a table declares; checked before every write because
    Parquet files enforce none of them."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    int_columns: tuple[str, ...] = ()


REPORT_CONTRACTS = {
    "agg_public_holiday": TableContract(
        "agg_public_holiday", AGG_PUBLIC_HOLIDAY, ("ingestion_date",),
        tuple(AGG_PUBLIC_HOLIDAY.fieldNames()), int_columns=HOLIDAY_MONTH_COLUMNS),
    "agg_shipments": TableContract(
        "agg_shipments", AGG_SHIPMENTS, ("ingestion_date",), tuple(AGG_SHIPMENTS.fieldNames()),
        int_columns=("tt_late_shipments", "tt_undelivered_items")),
    "best_performing_product": TableContract(
        "best_performing_product", BEST_PERFORMING_PRODUCT, ("ingestion_date",),
        tuple(BEST_PERFORMING_PRODUCT.fieldNames()), max_length={"product_name": 50},
        int_columns=("tt_review_points",)),
}
