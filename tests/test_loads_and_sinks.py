"""Loaders and table sinks on small CSV files written by the tests.

Every file here is made up for the tests, including the malformed ones.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators.quality import ConstraintViolation
from shoplens.plans import loads
from shoplens.plans.warehouse import KeyConflict, TableExists, Warehouse
from shoplens.sources.csv_feeds import FeedFormatError, number_tagged_rows, read_typed_csv
from tests import fixtures as fx
from tests.test_plans import plan

ORDERS_CSV = """order_id,customer_id,order_date,product_id,unit_price,quantity,total_price
1,11,2021-01-01,101,10.0,1,10.0
1,11,2021-01-01,101,10.0,1,10.0
2,12,,101,,2,
3,11,2021-01-02,102,25.5,1,25.5
"""
REVIEWS_SWAPPED = "product_id,review\n101,5\n101,5\n102,0\n"
SHIPMENTS_CSV = """shipment_id,order_id,shipment_date,delivery_date
1,1,2021-01-07,
2,2,,
"""


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_typed_load_binds_by_header_and_keeps_repeats(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    orders = loads.load_typed(spark, wh, write(workdir, "orders.csv", ORDERS_CSV), "fact_orders")
    assert orders.count() == 4
    row = orders.where("order_id = 2").first()
    assert row.order_date is None and row.unit_price is None and row.quantity == 2
    reviews = loads.load_typed(spark, wh, write(workdir, "reviews.csv", REVIEWS_SWAPPED),
                               "fact_reviews")
    assert reviews.columns == ["review", "product_id"]
    assert sorted(tuple(r) for r in reviews.collect()) == [(0, 102), (5, 101), (5, 101)]


@pytest.mark.parametrize("bad", ["1,x,2021-01-01,101,1.0,1,1.0", ",1,2021-01-01,101,1.0,1,1.0",
                                 "1,1,2021-13-45,101,1.0,1,1.0", "1,1,2021-01-01,101,abc,1,1.0"])
def test_bad_field_fails_load_and_keeps_old_table(spark, workdir, bad):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    loads.load_typed(spark, wh, write(workdir, "orders.csv", ORDERS_CSV), "fact_orders")
    header = ORDERS_CSV.splitlines()[0]
    path = write(workdir, "bad.csv", f"{header}\n5,5,2021-01-01,101,1.0,1,1.0\n{bad}\n")
    with pytest.raises(SparkRuntimeException, match="cannot read as|empty field"):
        loads.load_typed(spark, wh, path, "fact_orders")
    assert wh.read("fact_orders", schemas.FACT_ORDERS).count() == 4


def test_dates_are_parsed_once_and_only_in_their_usual_forms(spark, workdir):
    def read(*texts):
        path = f"{workdir}/dates-{len(os.listdir(workdir))}.csv"
        with open(path, "w") as file:
            file.write("\n".join(["n,day", *(f"{i},{text}" for i, text in enumerate(texts))]) + "\n")
        return read_typed_csv(spark, path, T.StructType.fromDDL("n int, day date"))

    rows = read("2022-09-06", "2022-09-06 09:30:00", "", "2020-02-29", "0001-01-01")
    assert [r.day for r in rows.orderBy("n").collect()] == [
        dt.date(2022, 9, 6), dt.date(2022, 9, 6), None, dt.date(2020, 2, 29), dt.date(1, 1, 1)]
    assert plan(rows).count("HH:mm:ss") == 1
    for text in ("2022-9-6", "2022-09", "2022-02-30", "2022-09-06T09:30:00", "6 Sep 2022"):
        with pytest.raises(SparkRuntimeException, match="cannot read as date"):
            read(text).collect()


def test_files_with_different_headers_fail_instead_of_swapping(spark, workdir):
    folder = os.path.join(workdir, "reviews")
    os.makedirs(folder)
    write(folder, "a.csv", "review,product_id\n5,101\n")
    write(folder, "b.csv", REVIEWS_SWAPPED)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_typed_csv(spark, folder, schemas.FACT_REVIEWS).collect()
    write(folder, "b.csv", "review,product_id\n4,102\n")
    assert sorted(tuple(r) for r in read_typed_csv(spark, folder, schemas.FACT_REVIEWS)
                  .collect()) == [(4, 102), (5, 101)]


def test_missing_header_column_raises(spark, workdir):
    path = write(workdir, "r.csv", "product_id\n1\n")
    with pytest.raises(FeedFormatError, match="header lacks columns"):
        read_typed_csv(spark, path, schemas.FACT_REVIEWS).collect()


def test_inferred_load_types(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    out = loads.load_inferred(spark, wh, write(workdir, "orders.csv", ORDERS_CSV), "orders")
    assert dict(out.dtypes) == {"order_id": "bigint", "customer_id": "bigint",
                                "order_date": "string", "product_id": "bigint",
                                "unit_price": "double", "quantity": "bigint",
                                "total_price": "double"}
    assert out.where("order_id = 1").first().order_date == "2021-01-01"
    again = loads.load_inferred(spark, wh, write(workdir, "orders.csv", ORDERS_CSV), "orders")
    assert again.count() == 4


def test_staging_append_is_positional_and_never_replaces(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    path = write(workdir, "orders.csv", ORDERS_CSV.replace("order_id,customer_id", "a,b"))
    once = loads.append_staging(spark, wh, path, "orders")
    assert once.count() == 4
    row = once.where("order_id = 3").first()
    assert row.order_date == "2021-01-02" and str(row.unit_price).startswith("25.5")
    assert loads.append_staging(spark, wh, path, "orders").count() == 8


def test_staging_rejects_int_overflow_and_long_dates(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    header = ORDERS_CSV.splitlines()[0]
    big = write(workdir, "big.csv", f"{header}\n1,1,2021-01-01,3000000000,1.0,1,1.0\n")
    with pytest.raises(SparkRuntimeException, match="cannot read as int"):
        loads.append_staging(spark, wh, big, "orders")
    assert wh.read("staging.orders", schemas.STAGING_ORDERS).count() == 0
    long_date = "x" * 201
    path = write(workdir, "s.csv", f"shipment_id,order_id,shipment_date,delivery_date\n1,1,{long_date},\n")
    with pytest.raises(SparkRuntimeException, match="longer than 200"):
        loads.append_staging(spark, wh, path, "shipment_deliveries")


def test_review_ids_are_dense_in_file_order_across_appends(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    lines = "\n".join(f"{1 + i % 5},{100 + i}" for i in range(2500))
    path = write(workdir, "reviews.csv", "review,product_id\n" + lines + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        loads.append_staging(spark, wh, path, "reviews")
        table = loads.append_staging(spark, wh, path, "reviews")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = sorted(table.collect())
    assert [r.review_id for r in rows] == list(range(1, 5001))
    assert [r.product_id for r in rows] == [100 + i for i in range(2500)] * 2
    assert rows[0].review == "1"


def test_rows_are_numbered_where_they_are(spark):
    tagged = spark.createDataFrame([("a", 0, 5, "x"), ("a", 0, 6, "y"), ("a", 9, 1, "z"), ("b", 0, 0, "x")],
                                   "_split_file string, _split_start long, _row_tag long, review string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the feed were large
    try:
        numbered = number_tagged_rows(tagged, "review_id", 10)
        assert "SortMergeJoin" not in plan(numbered)
        assert sorted(numbered.collect()) == [(11, "x"), (12, "y"), (13, "z"), (14, "x")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_write_modes(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    r, o, s, p, d = fx.frames(spark)
    wh.write("fact_orders", o, "replace")
    wh.write("fact_orders", o, "replace")
    wh.write("fact_orders", o, "append")
    with pytest.raises(TableExists):
        wh.write("fact_orders", o, "fail")
    table = wh.read("fact_orders", schemas.FACT_ORDERS)
    assert table.count() == 16 and table.columns == schemas.FACT_ORDERS.fieldNames()


def test_snapshot_insert_and_upsert(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    contract = schemas.REPORT_CONTRACTS["agg_shipments"]
    rows = lambda day, a, b: spark.createDataFrame([(day, a, b)], "x date, y int, z int")
    d1, d2 = dt.date(2022, 9, 6), dt.date(2022, 9, 7)
    wh.insert_snapshot("a.s", rows(d1, 1, 2), contract)
    with pytest.raises(KeyConflict):
        wh.insert_snapshot("a.s", rows(d1, 9, 9), contract)
    wh.upsert_snapshot("a.s", rows(d2, 3, 4), contract)
    wh.upsert_snapshot("a.s", rows(d1, 5, 6), contract)
    wh.upsert_snapshot("a.s", rows(d1, 5, 6), contract)
    wh.upsert_snapshot("a.s", spark.createDataFrame([], contract.schema), contract)
    stored = sorted(tuple(r) for r in wh.read("a.s", contract.schema).collect())
    assert stored == [(d1, 5, 6), (d2, 3, 4)]
    wh.insert_snapshot("a.s", rows(d1, 7, 8), contract, on_conflict="update")
    assert wh.read("a.s", contract.schema).where(F.col("ingestion_date") == d1).first()[1] == 7


def test_constraint_violation_blocks_write(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    contract = schemas.REPORT_CONTRACTS["best_performing_product"]
    row = (dt.date(2022, 9, 6), "n" * 51, dt.date(2021, 1, 1), True, 1) + (1.0,) * 7
    with pytest.raises(ConstraintViolation):
        wh.insert_snapshot("a.b", spark.createDataFrame([row], contract.schema), contract)
    with pytest.raises(ConstraintViolation):
        wh.insert_snapshot("a.b", spark.createDataFrame([row[:1] + (None,) + row[2:]],
                                                        contract.schema), contract)
    assert not wh.exists("a.b") or wh.read("a.b", contract.schema).count() == 0


def test_a_failed_replace_keeps_the_table_and_a_good_one_writes_once(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    wh.replace("facts", spark.range(3))
    with pytest.raises(Exception, match="stop here"):
        wh.replace("facts", spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop here")))
                                                  .otherwise(F.col("id")).cast("long").alias("id")))
    assert wh.read("facts").count() == 3
    wh.replace("facts", spark.range(7))
    assert wh.read("facts").count() == 7
