"""Physical plans of the table jobs: what must and must not appear."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shoplens.operators.reviews import leaders_over_time
from shoplens.plans import jobs
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", jobs.JOBS)
def test_no_cartesian_join_or_python_in_any_job(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [w for w in FORBIDDEN if w in text], text


def test_top_one_is_not_a_full_sort(spark):
    text = plan(jobs.most_reviewed_product(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_holiday_range_reaches_the_orders_scan(spark):
    text = plan(jobs.agg_public_holiday(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(order_date,2021-01-01)" in text
    assert "LessThanOrEqual(order_date,2021-12-31)" in text
    assert "ReadSchema: struct<order_date:date>" in text


def test_scorecard_scans_are_narrowed_to_the_winner(spark):
    text = plan(jobs.best_performing_product(spark, data_dir("sf0.01")))
    assert "EqualTo(product_id,10007)" in text


def test_counting_reports_do_not_materialise_order_rows_per_pair(spark):
    # The order side is aggregated before it meets the shipments.
    text = plan(jobs.agg_shipments(spark, data_dir("sf0.01")))
    assert text.count("HashAggregate") >= 4


def test_backfill_joins_shipments_to_orders_once(spark):
    tree = plan(jobs.agg_shipments_backfill(spark, data_dir("sf0.01"))).split("\n\n")[0]
    assert len(re.findall(r"Scan parquet", tree)) == 2, tree
    assert len(re.findall(r"Join", tree)) == 1, tree


def test_leaders_are_found_without_joining_the_counts_to_themselves(spark):
    counts = spark.createDataFrame([(7, 1, 2), (5, 1, 1), (5, 2, 1), (9, 3, 2), (9, 4, 1)],
                                   "product_id long, received_at int, n long")
    leaders = leaders_over_time(counts)
    assert sorted(leaders.collect()) == [(1, 7, 2), (2, 5, 2), (3, 5, 2), (4, 9, 3)]
    tree = plan(leaders)
    assert "Join" not in tree, tree
