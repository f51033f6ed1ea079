"""Claim propagation on hand-built receipts, checked against the recursive SQL statement.

The rows are made up for the test: one large receipt whose claims chain over
many rounds, plus odd rows (null receipt, null product, null claim date,
same-day and same-product claims, a claim past the window, repeated claim
rows, and a sale_id with lines on two receipts).
"""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd

from shoplens.operators import claims
from shoplens.sources.tables import SALES, WARRANTY, Tables

from conftest import assert_same_rows, rows_of

DAY0 = dt.date(2023, 1, 1)


def _rows():
    rng = random.Random(7)
    sales, warranty = [], []
    # One receipt with 240 claimed lines over 6 products, claims a few days apart: long chains.
    for i in range(240):
        sid = f"S{i}"
        sale_day = DAY0 + dt.timedelta(days=rng.randint(0, 200))
        sales.append((sid, sale_day, "ST1", f"P{i % 6}", 1, 1))
        warranty.append((f"C{i}", sale_day + dt.timedelta(days=rng.randint(0, 40)), sid, "Pending", None))
    # Small receipts with the odd cases.
    sales += [
        ("A1", DAY0, "ST1", "PA", 1, 2),
        ("A2", DAY0, "ST1", "PB", 1, 2),
        ("A3", DAY0, "ST1", "PA", 1, 2),
        ("A4", DAY0, "ST1", "PC", 1, 2),
        ("A5", DAY0, "ST1", None, 1, 2),
        ("A6", DAY0, "ST1", "PD", 1, None),
        ("A7", DAY0, "ST1", "PE", 1, 3),
        ("A7", DAY0 + dt.timedelta(days=5), "ST1", "PF", 1, 2),
        ("A8", None, "ST1", "PG", 1, 2),
    ]
    warranty += [
        ("W1", DAY0 + dt.timedelta(days=10), "A1", "Paid Repaired", None),
        ("W1", DAY0 + dt.timedelta(days=10), "A1", "Paid Repaired", None),
        ("W2", DAY0 + dt.timedelta(days=20), "A2", "Pending", None),
        ("W3", DAY0 + dt.timedelta(days=30), "A3", "Pending", None),
        ("W4", DAY0 + dt.timedelta(days=20), "A4", "Pending", None),
        ("W5", DAY0 + dt.timedelta(days=40), "A5", "Pending", None),
        ("W6", DAY0 + dt.timedelta(days=40), "A6", "Pending", None),
        ("W7", DAY0 + dt.timedelta(days=15), "A7", "Pending", None),
        ("W8", DAY0 + dt.timedelta(days=200), "A2", "Pending", None),
        ("W9", None, "A4", "Pending", None),
        ("W10", DAY0 + dt.timedelta(days=50), "A8", "Pending", None),
        ("W11", DAY0 + dt.timedelta(days=60), None, "Pending", None),
    ]
    stamp = dt.datetime(2024, 1, 1)
    warranty = [w[:4] + (stamp,) for w in warranty]
    return sales, warranty


def test_propagation_matches_recursive_sql(spark):
    sales, warranty = _rows()
    s_df = spark.createDataFrame(sales, SALES)
    w_df = spark.createDataFrame(warranty, WARRANTY)
    empty = spark.createDataFrame([], "x string")
    t = Tables(category=empty, products=empty, stores=empty, sales=s_df, warranty=w_df)
    got = claims.claim_propagation(t)

    con = duckdb.connect()
    con.register("retail_sales", pd.DataFrame(sales, columns=SALES.fieldNames()))
    con.register("warranty", pd.DataFrame(warranty, columns=WARRANTY.fieldNames()))
    want = con.execute(claims.CLAIM_PROPAGATION_SQL).fetchall()
    assert len(want) > 6
    assert_same_rows(rows_of(got), want)
