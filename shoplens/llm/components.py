"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join each node's neighbours to the least of them, itself included.

    ``larger_only`` moves the neighbours above the node, else those below it;
    taking turns halves the paths to the least node of a component.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    around = both if larger_only else both.where(F.col("dst") < F.col("src"))
    least = around.groupBy("src").agg(F.min("dst").alias("low")).select(
        "src", F.least("src", "low").alias("low"))
    moved = around.where(F.col("dst") > F.col("src")) if larger_only else around
    linked = moved.join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    if not larger_only:
        linked = linked.unionByName(least.select("src", F.col("low").alias("dst")))
    return linked.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(src, dst)``; the component is its least node.

    Each round is written to the shared folder, which cuts the lineage and
    survives lost executors.  No node's neighbours are ever gathered.
    """
    current = materialize(edges.select(F.greatest("src", "dst").alias("src"),
                                       F.least("src", "dst").alias("dst"))
                          .where("src != dst").distinct(), "links")
    seen = None
    while True:
        summary = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if summary == seen or not summary[0]:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                current.select("dst", "dst").distinct().toDF("node", "component"))
        seen = summary
        current = materialize(_point_to_least(_point_to_least(current, True), False), "links")
