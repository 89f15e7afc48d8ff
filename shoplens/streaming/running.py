"""Running figures maintained as feed files arrive.

* ``review_totals``: review count, points and last landing time per product.
* ``late_by_arrival``: shipment-order pairs and late pairs per landing day.
* ``review_leader``: after each landing time, the product with the most
  reviews so far.

The first two are sums by key, kept by Structured Streaming's own state store;
each batch upserts the figures that changed.  The leader is a global maximum,
which a store by key could not keep without sending every row through one group;
instead each batch combines the products' stored counts with its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import rules
from shoplens.operators.reviews import leaders_over_time
from shoplens.plans.warehouse import Warehouse
from shoplens.session import new_scratch_dir
from shoplens.streaming.tables import StreamedTable, batch_name

#: The batch that a row was written by.  A repeated batch must not build on its own rows.
BATCH = "_batch"
#: Counts that one task puts in order at a time.
ROWS_PER_TASK = 500_000


def _figures(warehouse: Warehouse, name: str, columns: str, order_col: str, block: str = "0") -> StreamedTable:
    """A table of running figures by its first column; they only grow, so the greatest is the latest."""
    schema = T.StructType.fromDDL(f"{columns}, {BATCH} string")
    return StreamedTable(warehouse, name, schema, schema.fieldNames()[0], order_col, block)


def _check_owner(table: StreamedTable, batch: str) -> None:
    """Raise ``ValueError`` if another stream keeps its figures in ``table``.

    A new checkpoint would count from nothing over the stored figures.
    """
    stream, number = batch.rsplit("-", 1)
    if number == "0" and table.read().where(~F.startswith(BATCH, F.lit(stream))).limit(1).count():
        raise ValueError(f"{table.name} holds the figures of another stream; "
                         "resume from its checkpoint or start a new table")


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool
           ) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _keep(figures: DataFrame, target: StreamedTable, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Upsert the figures that each batch changes."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        _check_owner(target, name)
        target.merge(batch.withColumn(BATCH, F.lit(name)), name)

    return _start(figures, apply, checkpoint, "update", available_now)


def review_totals_table(warehouse: Warehouse, name: str = "review_totals") -> StreamedTable:
    return _figures(warehouse, name, "product_id long, num_reviews long, review_points long, "
                    "last_received_at timestamp", "num_reviews", "product_id div 1000000")


def review_totals(reviews: DataFrame, target: StreamedTable, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep ``num_reviews``, ``review_points`` and ``last_received_at`` per
    product from a stream of review rows."""
    totals = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("num_reviews"), F.sum("review").alias("review_points"),
        F.max("received_at").alias("last_received_at"))
    return _keep(totals, target, checkpoint, available_now)


def late_by_arrival_table(warehouse: Warehouse, name: str = "late_by_arrival") -> StreamedTable:
    return _figures(warehouse, name, "received_date date, pairs long, late_pairs long", "pairs",
                    "year(received_date)")


def compact_order_side(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Orders reduced to ``(order_id, order_date, order_rows)`` and written
    once under the scratch root, so every micro-batch joins a small columnar
    copy instead of re-reading the orders feed."""
    path = new_scratch_dir(spark, "order-side")
    (orders.groupBy("order_id", "order_date").agg(F.count(F.lit(1)).alias("order_rows"))
     .write.parquet(path))
    return spark.read.parquet(path)


def late_by_arrival(shipments: DataFrame, order_side: DataFrame, target: StreamedTable,
                    checkpoint: str, late_days: int = rules.LATE_DAYS,
                    available_now: bool = True) -> StreamingQuery:
    """Pairs and late pairs per UTC landing day of the shipment rows.

    Every row counts under its own landing day however late it arrives; no
    watermark drops anything.
    """
    late = rules.is_late(late_days=late_days)
    per_day = (shipments.join(order_side, "order_id")
               .groupBy(rules.utc_date("received_at").alias("received_date"))
               .agg(F.sum("order_rows").alias("pairs"),
                    F.sum(F.when(late, F.col("order_rows")).otherwise(0)).alias("late_pairs")))
    return _keep(per_day, target, checkpoint, available_now)


def leader_tables(warehouse: Warehouse, prefix: str = "review_leader") -> tuple[StreamedTable, StreamedTable]:
    """(leaders per landing time, per-product running counts).

    A count stands beside the one before its last batch, where a repeated batch starts.
    """
    return (_figures(warehouse, f"{prefix}/leaders", "received_at timestamp, product_id long, num_reviews long",
                     "num_reviews", "year(received_at)"),
            _figures(warehouse, f"{prefix}/counts", "product_id long, num_reviews long, before_batch long",
                     "num_reviews", "product_id div 1000000"))


def review_leader(reviews: DataFrame, leaders: StreamedTable, totals: StreamedTable, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Track the most-reviewed product after every landing time.

    Files must land in landing-time order with all rows of one landing time
    together, as the feed delivers them; a file older than a recorded
    leader fails the batch instead of rewriting history.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        _check_owner(totals, name)
        # The files are parsed once; everything below reads these counts.
        counts = (batch.groupBy("product_id", "received_at").agg(F.count(F.lit(1)).alias("n"))
                  .persist())
        try:
            store(counts, name)
        finally:
            counts.unpersist()

    def store(counts: DataFrame, name: str) -> None:
        own = F.col(BATCH) == name
        before = totals.read().select("product_id", F.when(own, F.col("before_batch"))
                                      .otherwise(F.col("num_reviews")).alias("num_reviews"))
        last = leaders.read().where(~own).drop(BATCH).orderBy(F.desc("received_at")).limit(1)
        last_time = last.select("received_at").first()
        rows, first_time = counts.agg(F.count(F.lit(1)), F.min("received_at")).first()
        if last_time is not None and first_time is not None and first_time <= last_time[0]:
            raise ValueError(f"review file landed at {first_time} arrived after the leader "
                             f"for {last_time[0]} was recorded; files must land in order")
        # Sorting a product's counts by time takes memory for each row of a task.
        counts = counts.repartition(1 + rows // ROWS_PER_TASK, "product_id")
        leaders.merge(leaders_over_time(counts, before, last).withColumn(BATCH, F.lit(name)), name)
        known = F.coalesce("num_reviews", F.lit(0))
        added = counts.groupBy("product_id").agg(F.sum("n").alias("added")).join(before, "product_id", "left")
        totals.merge(added.select("product_id", (known + F.col("added")).alias("num_reviews"),
                                  known.alias("before_batch"), F.lit(name).alias(BATCH)), name)

    return _start(reviews, apply, checkpoint, "append", available_now)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
