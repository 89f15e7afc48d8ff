"""Shipment aggregates over shipment-order pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import rules
from shoplens.operators.pairs import weighted_pairs


def _weighted_count(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("pairs")).otherwise(0)), F.lit(0)).cast("long")


def shipment_counts(orders: DataFrame, shipments: DataFrame,
                    as_of_date: dt.date = rules.AS_OF_DATE,
                    late_days: int = rules.LATE_DAYS,
                    age_days: int = rules.UNDELIVERED_AGE_DAYS,
                    at_least: bool = False) -> DataFrame:
    """Global ``pairs``, ``late_pairs`` and ``undelivered_pairs`` (one row,
    also on empty input)."""
    wp = weighted_pairs(orders, shipments)
    return wp.agg(
        _weighted_count(F.lit(True)).alias("pairs"),
        _weighted_count(rules.is_late(late_days=late_days)).alias("late_pairs"),
        _weighted_count(rules.is_undelivered(as_of_date, age_days=age_days, at_least=at_least))
        .alias("undelivered_pairs"))


def shipment_shares(orders: DataFrame, shipments: DataFrame,
                    late_days: int = rules.LATE_DAYS) -> DataFrame:
    """Per product with at least one pair: ``pairs``, ``late_pairs`` and the
    early and late shares, each rounded separately (early = not late)."""
    wp = weighted_pairs(orders, shipments, order_columns=("order_date", "product_id"))
    per_product = wp.groupBy("product_id").agg(
        _weighted_count(F.lit(True)).alias("pairs"),
        _weighted_count(rules.is_late(late_days=late_days)).alias("late_pairs"))
    return per_product.select(
        "product_id", "pairs", "late_pairs",
        rules.pct(F.col("pairs") - F.col("late_pairs"), "pairs").alias("pct_early_shipments"),
        rules.pct("late_pairs", "pairs").alias("pct_late_shipments"))


def orphan_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipment rows whose ``order_id`` appears in no order row, repeats kept."""
    known = orders.select("order_id").distinct()
    return shipments.join(known, "order_id", "left_anti").select(*shipments.columns)


ANOMALIES = ("delivered_before_shipped", "delivered_not_shipped",
             "shipped_before_ordered", "order_date_missing")


def date_anomalies(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Pairs per date anomaly, zeros included; a pair may count under several."""
    wp = weighted_pairs(orders, shipments)
    o, s, d = F.col("order_date"), F.col("shipment_date"), F.col("delivery_date")
    conds = {
        "delivered_before_shipped": s.isNotNull() & d.isNotNull() & (d < s),
        "delivered_not_shipped": d.isNotNull() & s.isNull(),
        "shipped_before_ordered": s.isNotNull() & o.isNotNull() & (s < o),
        "order_date_missing": o.isNull(),
    }
    totals = wp.agg(*[_weighted_count(conds[name]).alias(name) for name in ANOMALIES])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("anomaly"), F.col(name).alias("pairs")) for name in ANOMALIES
    ])).alias("a")).select("a.anomaly", "a.pairs")


def lag_distribution(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Pairs per ``(stage, days)``: ``ship_lag`` is shipment minus order date,
    ``delivery_lag`` delivery minus shipment date; NULL lags are left out."""
    wp = weighted_pairs(orders, shipments)
    stages = F.array(
        F.struct(F.lit("ship_lag").alias("stage"),
                 rules.days_between("shipment_date", "order_date").alias("days")),
        F.struct(F.lit("delivery_lag").alias("stage"),
                 rules.days_between("delivery_date", "shipment_date").alias("days")))
    return (wp.select(F.explode(stages).alias("s"), "pairs")
            .where(F.col("s.days").isNotNull())
            .groupBy(F.col("s.stage").alias("stage"), F.col("s.days").cast("int").alias("days"))
            .agg(F.sum("pairs").alias("pairs")))
