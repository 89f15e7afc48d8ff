"""Operators against brute-force Python on random small inputs, including hot
keys repeated on both sides of a join and rows that tie."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.functions import rules
from shoplens.operators.shipments import shipment_counts, shipment_shares

BASE = dt.date(2022, 8, 1)
day = st.one_of(st.none(), st.integers(0, 40).map(lambda i: BASE + dt.timedelta(days=i)))
key = st.sampled_from([1, 1, 1, 2, 3])  # order 1 is hot on both sides
orders_st = st.lists(st.tuples(key, day, st.sampled_from([7, 8])), max_size=25)
ships_st = st.lists(st.tuples(key, day, day), max_size=25)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def late(o, s, d):
    return o is not None and s is not None and d is None and (s - o).days >= 6


def undelivered(o, s, d, as_of, age=15):
    return o is not None and s is None and d is None and (as_of - o).days == age


@SLOW
@given(orders_st, ships_st)
def test_weighted_pair_counts_equal_raw_pairs(spark, orders, ships):
    o = spark.createDataFrame([(k, d, p) for k, d, p in orders],
                              "order_id long, order_date date, product_id long")
    s = spark.createDataFrame(ships, "order_id long, shipment_date date, delivery_date date")
    pairs = [(od, sd, dd, p) for k, od, p in orders for k2, sd, dd in ships if k == k2]
    as_of = BASE + dt.timedelta(days=20)
    got = shipment_counts(o, s, as_of).first()
    assert (got.pairs, got.late_pairs, got.undelivered_pairs) == (
        len(pairs), sum(late(a, b, c) for a, b, c, _ in pairs),
        sum(undelivered(a, b, c, as_of) for a, b, c, _ in pairs))
    by_product = {r.product_id: (r.pairs, r.late_pairs) for r in shipment_shares(o, s).collect()}
    want = Counter(p for *_, p in pairs)
    want_late = Counter(p for a, b, c, p in pairs if late(a, b, c))
    assert by_product == {p: (n, want_late[p]) for p, n in want.items()}


rows_st = st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 3),
                             st.one_of(st.none(), st.integers(0, 2))), max_size=20)


@SLOW
@given(st.integers(0, 10**6), st.integers(1, 10**6))
def test_pct_matches_decimal_rounding(spark, part, total):
    from decimal import ROUND_HALF_UP, Decimal
    part = part % (total + 1)
    row = spark.range(1).select(rules.pct(lambda_col(part), lambda_col(total)).alias("p")).first()
    want = float((Decimal(part) * 100 / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert row.p == want


def lambda_col(v):
    from pyspark.sql import functions as F
    return F.lit(v).cast("long")


def test_hot_key_on_both_sides_counts_pairs_without_forming_them(spark):
    from pyspark.sql import functions as F
    import time

    n = 20000
    orders = spark.range(n).select(F.lit(1).cast("long").alias("order_id"),
                                   F.lit(BASE).alias("order_date"),
                                   (F.col("id") % 3).alias("product_id"))
    ships = spark.range(n).select(
        F.lit(1).cast("long").alias("order_id"),
        F.when(F.col("id") % 2 == 0, F.lit(BASE + dt.timedelta(days=9))).alias("shipment_date"),
        F.lit(None).cast("date").alias("delivery_date"))
    start = time.perf_counter()
    got = shipment_counts(orders, ships, BASE + dt.timedelta(days=15)).first()
    elapsed = time.perf_counter() - start
    assert (got.pairs, got.late_pairs, got.undelivered_pairs) == (n * n, n * n // 2, n * n // 2)
    assert elapsed < 60


def test_reports_ignore_row_order_and_partitioning(spark):
    from pyspark.sql import functions as F

    from shoplens.plans import reports
    from tests import fixtures as fx

    def run(frames):
        r, o, s, p, d = frames
        day = dt.date(2022, 9, 6)
        return (reports.agg_public_holiday(o, d, day).collect(),
                reports.agg_shipments(o, s, day).collect(),
                reports.best_performing_product(r, o, s, p, d, day).collect(),
                sorted(reports.product_scorecards(r, o, s, p, d).collect()))

    base = fx.frames(spark)
    want = run(base)
    for n in (1, 3, 7):
        shuffled = [df.repartition(n).orderBy(F.rand(seed=n)) for df in base]
        assert run(shuffled) == want
