"""The three daily reports on the golden fixture and on edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.plans import reports
from tests import fixtures as fx

DAY = dt.date(2022, 9, 6)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return tuple(rows[0])


def test_golden_holiday_report(spark):
    r, o, s, p, d = fx.frames(spark)
    assert one(reports.agg_public_holiday(o, d, DAY)) == (DAY, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1)


def test_golden_shipments_report(spark):
    r, o, s, p, d = fx.frames(spark)
    assert one(reports.agg_shipments(o, s, DAY)) == (DAY, 2, 1)


def test_golden_scorecard(spark):
    r, o, s, p, d = fx.frames(spark)
    row = one(reports.best_performing_product(r, o, s, p, d, DAY))
    assert row == (DAY, "kettle", dt.date(2021, 1, 1), False, 23, 16.67, 0.0, 16.67, 16.67, 50.0,
                   75.0, 25.0)


def test_golden_scorecard_public_holiday_rule(spark):
    r, o, s, p, d = fx.frames(spark)
    row = one(reports.best_performing_product(r, o, s, p, d, DAY, holiday_rule="public_holiday"))
    assert row[3] is True


def test_no_orders(spark):
    r, o, s, p, d = fx.frames(spark, orders=[])
    assert one(reports.agg_public_holiday(o, d, DAY)) == (DAY,) + (0,) * 12
    assert reports.agg_shipments(o, s, DAY).count() == 0
    assert reports.best_performing_product(r, o, s, p, d, DAY).count() == 0


def test_no_reviews_or_missing_calendar_day_gives_no_scorecard(spark):
    r, o, s, p, d = fx.frames(spark, reviews=[])
    assert reports.best_performing_product(r, o, s, p, d, DAY).count() == 0
    dates = [row for row in fx.DATES if row[0] != dt.date(2021, 1, 1)]
    r, o, s, p, d = fx.frames(spark, dates=dates)
    assert reports.best_performing_product(r, o, s, p, d, DAY).count() == 0


def test_winner_without_shipments_or_name_gives_nulls(spark):
    orders = [(1000, 1, dt.date(2021, 1, 1), 500, 1.0, 1, 1.0)]
    r, o, s, p, d = fx.frames(spark, orders=orders, reviews=[(5, 500)])
    row = one(reports.best_performing_product(r, o, s, p, d, DAY))
    assert row[1] is None and row[-1] is None and row[-2] is None


def test_ties_pick_lowest_product_and_earliest_day(spark):
    reviews = [(5, 7), (5, 3), (1, 3), (1, 7)]
    orders = [(1, 1, dt.date(2021, 1, 4), 3, 1.0, 1, 1.0), (2, 1, dt.date(2021, 1, 1), 3, 1.0, 1, 1.0)]
    r, o, s, p, d = fx.frames(spark, orders=orders, reviews=reviews,
                              products=[(3, "three"), (7, "seven")])
    row = one(reports.best_performing_product(r, o, s, p, d, DAY))
    assert row[1:3] == ("three", dt.date(2021, 1, 1))


def test_null_working_day(spark):
    dates = [(dt.date(2021, 1, 1), 5, None)]
    r, o, s, p, d = fx.frames(spark, dates=dates)
    assert one(reports.agg_public_holiday(o, d, DAY))[1] == 0
    assert one(reports.best_performing_product(r, o, s, p, d, DAY))[3] is True


def test_out_of_range_scores_count_only_in_totals(spark):
    reviews = [(0, 1), (6, 1), (5, 1), (5, 1)]
    stats = reports.star_distribution(spark.createDataFrame(reviews, "review long, product_id long"))
    row = stats.collect()[0]
    assert (row.num_reviews, row.review_points, row.stars_5) == (4, 16, 2)
    assert row.pct_five_star_review == 50.0 and row.pct_one_star_review == 0.0


@pytest.mark.parametrize("part,total,share", [(1, 32, 3.13), (201, 20000, 1.01), (1, 3, 33.33),
                                               (2, 3, 66.67), (1, 8, 12.5), (0, 5, 0.0)])
def test_share_rounding_is_exact(spark, part, total, share):
    reviews = [(5, 1)] * part + [(4, 1)] * (total - part)
    row = reports.star_distribution(spark.createDataFrame(reviews, "review long, product_id long")).first()
    assert row.pct_five_star_review == share


def test_repeated_order_rows_multiply_pairs(spark):
    orders = fx.ORDERS + [fx.ORDERS[0]]
    r, o, s, p, d = fx.frames(spark, orders=orders)
    assert one(reports.agg_shipments(o, s, DAY)) == (DAY, 3, 1)


def test_repeated_calendar_row_does_not_change_holiday_counts(spark):
    r, o, s, p, d = fx.frames(spark, dates=fx.DATES + [fx.DATES[0]])
    assert one(reports.agg_public_holiday(o, d, DAY))[1] == 2


def test_repeated_dimension_keys_of_the_winner_raise(spark):
    r, o, s, p, d = fx.frames(spark, products=fx.PRODUCTS + [(101, "kettle II")])
    with pytest.raises(reports.DimensionKeyError):
        reports.best_performing_product(r, o, s, p, d, DAY)
    r, o, s, p, d = fx.frames(spark, dates=fx.DATES + [fx.DATES[0]])
    with pytest.raises(reports.DimensionKeyError):
        reports.best_performing_product(r, o, s, p, d, DAY)


def test_undelivered_at_least(spark):
    r, o, s, p, d = fx.frames(spark)
    assert one(reports.agg_shipments(o, s, DAY, at_least=True)) == (DAY, 2, 2)


def test_backfill_matches_daily_runs(spark):
    r, o, s, p, d = fx.frames(spark)
    first, last = dt.date(2022, 9, 1), dt.date(2022, 9, 6)
    got = {row[0]: tuple(row) for row in reports.agg_shipments_backfill(o, s, first, last).collect()}
    for i in range((last - first).days + 1):
        as_of = first + dt.timedelta(days=i)
        day = as_of + dt.timedelta(days=1)
        assert got[day] == one(reports.agg_shipments(o, s, day, as_of))


def test_scorecards_cover_every_reviewed_product(spark):
    r, o, s, p, d = fx.frames(spark)
    cards = {row.product_id: row for row in reports.product_scorecards(r, o, s, p, d).collect()}
    assert set(cards) == {101, 102, 103}
    assert cards[101].pct_late_shipments == 25.0 and cards[101].is_public_holiday is False
    assert cards[103].product_name is None and cards[103].pct_late_shipments is None
