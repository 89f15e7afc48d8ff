"""Small hand-built inputs: the golden fixture and helpers for edge cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shoplens import schemas

D = dt.date

ORDERS = [  # order_id, customer_id, order_date, product_id, unit_price, quantity, total_price
    (1, 11, D(2021, 1, 1), 101, 10.0, 1, 10.0),
    (2, 12, D(2021, 1, 1), 101, 10.0, 2, 20.0),
    (3, 11, D(2021, 1, 2), 102, 25.5, 1, 25.5),
    (4, 13, D(2021, 1, 4), 101, 10.0, 1, 10.0),
    (5, 12, D(2021, 12, 27), 102, 25.5, 2, 51.0),
    (6, 14, D(2022, 1, 3), 103, 4.0, 5, 20.0),
    (7, 13, D(2022, 8, 21), 101, 10.0, 3, 30.0),
    (8, 14, D(2022, 8, 20), 102, 25.5, 1, 25.5),
]
# Product 102 has the best average but fewer reviews than 101.
REVIEWS = [(5, 101), (5, 101), (5, 101), (4, 101), (3, 101), (1, 101), (5, 102), (5, 102),
           (2, 103)]
# Late at exactly 6 days; 5 days; slow but delivered; late; unshipped at 15
# days; unshipped at 16 days; orphan.
SHIPMENTS = [
    (1, 1, D(2021, 1, 7), None),
    (2, 2, D(2021, 1, 6), None),
    (3, 4, D(2021, 1, 14), D(2021, 1, 16)),
    (4, 5, D(2022, 1, 5), None),
    (5, 7, None, None),
    (6, 8, None, None),
    (7, 99, D(2021, 2, 1), None),
]
PRODUCTS = [(101, "kettle"), (102, "lamp")]
DATES = [
    (D(2021, 1, 1), 5, False), (D(2021, 1, 2), 6, False), (D(2021, 1, 4), 1, True),
    (D(2021, 12, 27), 1, False), (D(2022, 1, 3), 1, False), (D(2022, 8, 20), 6, False),
    (D(2022, 8, 21), 7, False),
]


def frames(spark, orders=ORDERS, reviews=REVIEWS, shipments=SHIPMENTS, products=PRODUCTS,
           dates=DATES):
    """(reviews, orders, shipments, products, dates) DataFrames."""
    return (spark.createDataFrame(reviews, schemas.FACT_REVIEWS),
            spark.createDataFrame(orders, schemas.FACT_ORDERS),
            spark.createDataFrame(shipments, schemas.FACT_SHIPMENTS),
            spark.createDataFrame(products, schemas.DIM_PRODUCTS),
            spark.createDataFrame(dates, schemas.DIM_DATES))
