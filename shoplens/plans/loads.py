"""Loading CSV feeds into tables: typed fact loads, inferred loads and raw
staging appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.session import new_scratch_dir
from shoplens.sources.csv_feeds import (number_tagged_rows, read_inferred_csv,
                                        read_positional_csv, read_typed_csv)
from shoplens.plans.warehouse import Warehouse

STAGING = "staging"
#: The longest product name that the scorecard stores.
NAME_CHARS = schemas.REPORT_CONTRACTS["best_performing_product"].max_length["product_name"]
# The column order each raw feed file carries, as the bulk loader lists it.
STAGING_FILE_COLUMNS = {
    "orders": ("order_id", "customer_id", "order_date", "product_id", "unit_price", "quantity",
               "total_price"),
    "reviews": ("review", "product_id"),
    "shipment_deliveries": ("shipment_id", "order_id", "shipment_date", "delivery_date"),
}


def load_typed(spark: SparkSession, warehouse: Warehouse, csv_path: str, table: str) -> DataFrame:
    """Replace fact ``table`` with the typed rows of ``csv_path``.

    Columns bind by header name; a bad integer or date field fails the load
    and the previous table stays.  Returns the stored table.
    """
    schema = schemas.FACT_SCHEMAS[table]
    rows = read_typed_csv(spark, csv_path, schema, required=schemas.FACT_REQUIRED[table])
    warehouse.replace(table, rows)
    return warehouse.read(table, schema)


def load_inferred(spark: SparkSession, warehouse: Warehouse, csv_path: str,
                  table: str) -> DataFrame:
    """Replace ``table`` with ``csv_path`` typed from its values."""
    warehouse.replace(table, read_inferred_csv(spark, csv_path))
    return warehouse.read(table)


def append_staging(spark: SparkSession, warehouse: Warehouse, csv_path: str, feed: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Append a raw feed file to ``staging.<feed>``, binding fields by position.

    ``columns`` is the file's column list (defaults to the feed's usual
    order).  The table is created if absent and never replaced; a rerun adds
    the rows again.  Reviews get a ``review_id`` numbering the new lines in
    file order after the largest id already stored.  Returns the table.
    """
    table = f"{STAGING}.{feed}"
    target = schemas.STAGING_SCHEMAS[feed]
    columns = tuple(columns or STAGING_FILE_COLUMNS[feed])
    warehouse.ensure(table, target)
    limits = ({"shipment_date": schemas.STAGING_DATE_MAX_CHARS,
               "delivery_date": schemas.STAGING_DATE_MAX_CHARS}
              if feed == "shipment_deliveries" else None)
    if "review_id" not in target.fieldNames():
        rows = read_positional_csv(spark, csv_path, columns, target, max_chars=limits)
        warehouse.append(table, rows.select(*target.fieldNames()))
        return warehouse.read(table, target)
    # Serial ids: stage the parsed, tagged rows once (parse errors stop here),
    # then number them from the staged copy after the current largest id.
    tagged = read_positional_csv(spark, csv_path, columns, target, max_chars=limits,
                                 tag_rows=True)
    staged = new_scratch_dir(spark, f"stage-{feed}")
    tagged.write.parquet(staged)
    start = warehouse.read(table, target).agg(F.max("review_id")).first()[0] or 0
    numbered = number_tagged_rows(spark.read.parquet(staged), "review_id", start)
    warehouse.append(table, numbered.select(*target.fieldNames()))
    return warehouse.read(table, target)


def load_products(warehouse: Warehouse, listed: DataFrame, orders: DataFrame, reviews: DataFrame,
                  table: str = "dim_products") -> DataFrame:
    """Write the product dimension: one storable name for every product that any feed mentions.

    Names lose blanks at both ends and all after ``NAME_CHARS`` characters.  Of
    several names the lowest counts; a product without one is called
    ``unknown product <id>``.  ``num_names`` counts the different names, and
    ``listed`` tells whether the product list has the product at all.
    """
    blank = F.lit(" ")
    name = F.rtrim(F.left(F.btrim("product_name", blank), F.lit(NAME_CHARS)), blank)
    named = listed.select("product_id", F.when(name != "", name).alias("name"), F.lit(True).alias("listed"))
    mentioned = orders.select("product_id").union(reviews.select("product_id")).distinct()
    products = (named.unionByName(mentioned, allowMissingColumns=True).distinct().groupBy("product_id")
                .agg(F.min("name").alias("name"), F.count_if(F.col("name").isNotNull()).alias("num_names"),
                     F.coalesce(F.bool_or("listed"), F.lit(False)).alias("listed")))
    unknown = F.concat(F.lit("unknown product "), F.col("product_id"))
    warehouse.replace(table, products.select(
        "product_id", F.coalesce("name", unknown).alias("product_name"), "num_names", "listed"))
    return warehouse.read(table)
