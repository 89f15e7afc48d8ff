"""Review aggregates: counts, points, star histogram and the top product.

Reviews are the largest feed and one product can hold a large share of them.
Every operator here is a hash aggregate keyed by ``product_id`` (or global),
so Spark combines map-side before the shuffle and a hot product costs one
partial row per task, not one task holding its reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import rules
from shoplens.schemas import STAR_SHARE_COLUMNS

STAR_COUNT_COLUMNS = tuple(f"stars_{k}" for k in range(1, 6))


def review_stats(reviews: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Per product: ``num_reviews`` (rows, identical ones included),
    ``review_points`` (sum of scores, out-of-range ones included) and
    ``stars_1`` .. ``stars_5`` (rows with exactly that score)."""
    r = F.col("review")
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum(r).alias("review_points"),
        *[F.count_if(r == k).alias(name) for k, name in enumerate(STAR_COUNT_COLUMNS, 1)])


def with_star_shares(stats: DataFrame) -> DataFrame:
    """Adds ``pct_one_star_review`` .. ``pct_five_star_review``: each star
    count over ``num_reviews`` times 100, rounded exactly to two places."""
    return stats.select(
        "*", *[rules.pct(count, "num_reviews").alias(share)
               for count, share in zip(STAR_COUNT_COLUMNS, STAR_SHARE_COLUMNS)])


def top_product(stats: DataFrame) -> DataFrame:
    """The one product with the most reviews, lowest ``product_id`` on ties.

    Plans as a per-partition top-1 and a final merge, never a full sort.
    """
    return stats.orderBy(F.desc("num_reviews"), F.asc_nulls_last("product_id")).limit(1)


def product_names(products: DataFrame) -> DataFrame:
    """One name per product: the smallest non-NULL name by code point, NULL
    when a product has only NULL names."""
    return products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))


def review_counts_by_name(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews per ``(product_id, product_name)`` after a left join to the
    product table: a product listed under two names gives two rows, each
    counting all its reviews; an unlisted one gives a NULL name.

    Reviews are counted per product before the join, so the join sees one row
    per product instead of every review.
    """
    per_product = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_product.join(products.select("product_id", "product_name"), "product_id", "left")
            .groupBy("product_id", "product_name")
            .agg(F.sum("n").alias("num_reviews")))


def out_of_range_scores(reviews: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """``(product_id, review, bad_reviews)`` for scores outside ``low``..``high``."""
    r = F.col("review")
    return (reviews.where((r < low) | (r > high))
            .groupBy("product_id", "review").agg(F.count(F.lit(1)).alias("bad_reviews")))


def leaders_over_time(batch: DataFrame, prior_totals: DataFrame | None = None,
                      prior_leader: DataFrame | None = None) -> DataFrame:
    """``received_at, product_id, num_reviews`` of the most-reviewed product at each landing time.

    ``batch``: reviews counted as ``n`` by ``product_id`` and ``received_at``;
    ``prior_totals``: running count per product before them;
    ``prior_leader``: the last leader row before them.

    Counts only grow, so a product that leads at t got its count at a landing
    time up to t where no other product got more.  It is enough to keep, of each
    landing time, the greatest count and the lowest id that has it, and then to
    take the running maximum over the times.
    """
    count = F.sum("n").over(Window.partitionBy("product_id").orderBy("received_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    if prior_totals is not None:
        batch = batch.join(prior_totals.withColumnRenamed("num_reviews", "base"), "product_id", "left")
        count = F.coalesce("base", F.lit(0)) + count
    # The complement reverses the order of ids, so that the greatest is the lowest id.
    standing = F.struct(F.col("num_reviews"), F.bitwise_not("product_id").alias("rank"))
    per_time = (batch.select("product_id", "received_at", count.alias("num_reviews"))
                .groupBy("received_at", "num_reviews").agg(F.min("product_id").alias("product_id"))
                .groupBy("received_at").agg(F.max(standing).alias("top"))
                .withColumn("in_batch", F.lit(True)))
    if prior_leader is not None:
        per_time = per_time.unionByName(
            prior_leader.select("received_at", standing.alias("top"), F.lit(False).alias("in_batch")))
    # One row per landing time: a small, single-partition running maximum.
    in_time = Window.orderBy("received_at", "in_batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_time.select("received_at", "in_batch", F.max("top").over(in_time).alias("lead"))
            .where("in_batch")
            .select("received_at", F.bitwise_not("lead.rank").alias("product_id"), "lead.num_reviews"))
