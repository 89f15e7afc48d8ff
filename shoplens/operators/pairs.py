"""Shipment-order pairs.

Shipments join orders on ``order_id``; the unit every shipment report counts
is the joined pair, so a repeated row on either side multiplies pairs.

``order_shipment_pairs`` materialises the pairs and is meant for row-level
output.  Counting reports use ``weighted_pairs``: the order side is first
aggregated to one row per ``(order_id, <order attributes>)`` with the number of
order rows it stands for, and every joined row carries that count as ``pairs``.
Summing ``pairs`` gives the same totals as counting raw pairs, but a hot
``order_id`` repeated on both sides no longer fans out quadratically: the
aggregated side holds at most one row per distinct attribute value, so the
join output grows only linearly with the shipment rows.  The aggregate runs a
map-side partial aggregation before its shuffle, and AQE's skew-join split
handles a hot key on the shipment side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIPMENT_COLUMNS = ("shipment_id", "order_id", "shipment_date", "delivery_date")


def order_shipment_pairs(orders: DataFrame, shipments: DataFrame,
                         order_columns: Sequence[str] = ("order_date",),
                         shipment_columns: Sequence[str] = SHIPMENT_COLUMNS) -> DataFrame:
    """Every shipment row paired with every order row of equal ``order_id``.

    Orphan shipments and orders without shipments drop out (inner join).
    """
    ship_cols = list(dict.fromkeys(["order_id", *shipment_columns]))
    order_cols = list(dict.fromkeys(["order_id", *order_columns]))
    return shipments.select(*ship_cols).join(orders.select(*order_cols), "order_id", "inner")


def weighted_pairs(orders: DataFrame, shipments: DataFrame,
                   order_columns: Sequence[str] = ("order_date",),
                   shipment_columns: Sequence[str] = ("shipment_date", "delivery_date"),
                   ) -> DataFrame:
    """Pairs grouped by the order attributes they need, with a ``pairs`` count.

    Output: ``order_id``, ``order_columns``, ``shipment_columns`` and ``pairs``,
    the number of order rows each shipment row pairs with.
    """
    order_side = (orders.groupBy("order_id", *order_columns)
                  .agg(F.count(F.lit(1)).alias("pairs")))
    ship_side = shipments.select("order_id", *shipment_columns)
    return ship_side.join(order_side, "order_id", "inner")
