"""Data-quality reports over the feeds and dimensions.

These surface what the daily reports silently drop or mis-count: orphan
shipments, orders never shipped, repeated dimension keys, over-long names,
out-of-range scores, duplicated deliveries and contradictory dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.operators import quality
from shoplens.schemas import STAR_SHARE_COLUMNS, TableContract

SCORECARD_COLUMNS = (
    "product_id", "product_name", "num_reviews", "most_ordered_day", "is_public_holiday",
    "tt_review_points", *STAR_SHARE_COLUMNS, "pct_early_shipments", "pct_late_shipments")

# Product scorecards checked as candidate rows of the scorecard table, keyed by product.
SCORECARD_CANDIDATES = TableContract(
    name="best_performing_product", schema=T.StructType([]), key=("product_id",),
    not_null=SCORECARD_COLUMNS, max_length={"product_name": 50},
    int_columns=("num_reviews", "tt_review_points"))


def dimension_key_check(products: DataFrame, dates: DataFrame) -> DataFrame:
    """Dimension keys listed more than once, with copies and whether the
    copies are identical."""
    return (quality.duplicate_keys(products, "dim_products", "product_id")
            .unionByName(quality.duplicate_keys(dates, "dim_dates", "calendar_dt")))


def exact_duplicate_rows(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column."""
    return (quality.exact_duplicates(orders, "feed_orders")
            .unionByName(quality.exact_duplicates(shipments, "feed_shipment_deliveries")))


def scorecard_violations(scorecards: DataFrame,
                         contract: TableContract = SCORECARD_CANDIDATES) -> DataFrame:
    """Constraint violations of scorecard rows before they may be written."""
    return quality.constraint_violations(scorecards, contract)
