"""Versions of records, deliveries, tables by name and the database, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens import schemas
from shoplens.plans import  history

DAY = lambda d, h=0: dt.datetime(2022, 1, d, h)


def orders(spark, *rows):
    """``(order_id, quantity, order_date, received_at)`` as order rows."""
    return spark.createDataFrame([(i, 1, date, 1, None, q, None, at) for i, q, date, at in rows],
                                 schemas.FEED_SCHEMAS["fact_orders"])


def shipments(spark, *rows):
    return spark.createDataFrame([*rows], schemas.FEED_SCHEMAS["fact_shipment_deliveries"])


def test_facts_as_of_any_moment(spark):
    fed = orders(spark, (1, 5, None, DAY(1)), (1, 5, None, DAY(2)), (1, 7, None, DAY(3)), (1, 5, None, DAY(4)), (2, 1, None, DAY(3)))
    versions = history.fact_history(fed, shipments(spark)).cache()
    assert [(r.version, r.quantity, r.valid_from, r.valid_to) for r in versions.where("record_id = 1").orderBy("version").collect()] == [
        (1, 5, DAY(1), DAY(3)), (2, 7, DAY(3), DAY(4)), (3, 5, DAY(4), None)]
    known = lambda at: sorted((r.record_id, r.quantity) for r in history.facts_as_of(versions, at).collect())
    assert known(DAY(2, 12)) == [(1, 5)] and known(DAY(3)) == [(1, 7), (2, 1)] and known(dt.datetime(2021, 1, 1)) == []


def test_a_partial_redelivery_is_noticed(spark):
    reviews = spark.createDataFrame([(5, 1, DAY(1)), (5, 1, DAY(1))], schemas.FEED_SCHEMAS["fact_reviews"])
    fed = orders(spark, (1, 1, None, DAY(1)), (2, 1, None, DAY(1)), (2, 1, None, DAY(1)), (1, 2, None, DAY(2)), (2, 1, None, DAY(2)),
                 (2, 0, None, DAY(2)), (3, 1, None, DAY(2)))
    found = {tuple(r) for r in history.delivery_audit(fed, reviews, shipments(spark)).collect()}
    assert found == {("feed_orders", DAY(1), 3, 2, 0, 0, 1), ("feed_orders", DAY(2), 4, 1, 1, 1, 1),
                     ("feed_reviews", DAY(1), 2, 2, 0, 0, 0)}


def test_a_late_shipment_is_known_until_its_delivery_lands(spark):
    """Also an order whose date is corrected, and a figure that changes twice on one day."""
    friday = dt.date(2021, 1, 1)
    fed = orders(spark, (1, 1, friday, DAY(1)), (1, 1, dt.date(2021, 1, 2), DAY(4)), (2, 1, dt.date(2021, 12, 18), DAY(2)))
    sent = shipments(spark, (9, 1, dt.date(2021, 2, 1), None, DAY(2)), (9, 1, dt.date(2021, 2, 1), dt.date(2021, 2, 2), DAY(3)),
                     (8, 2, None, None, DAY(2)), (7, 1, dt.date(2021, 3, 1), None, DAY(4)), (7, 1, None, None, DAY(4, 5)))
    reviews = spark.createDataFrame([(4, 6, DAY(2)), (1, 5, DAY(3)), (3, 5, DAY(5))], schemas.FEED_SCHEMAS["fact_reviews"])
    dates = spark.createDataFrame([(friday, 5, False)], schemas.DIM_DATES)
    rows = history.reports_as_known(fed, reviews, sent, dates).orderBy("ingestion_date").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (0, 0, 1, None, None), (1, 0, 1, 6, 4), (0, 1, 1, 5, 1), (0, 0, 0, 5, 1), (0, 0, 0, 5, 4)]
