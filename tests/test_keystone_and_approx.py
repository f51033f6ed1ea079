"""Keystone measures and lifecycle labels of hand-made rows, ranks against their definition,
and the approximate aggregates against their stated error bounds."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from shoplens.sources.tables import SCHEMAS, Tables


def _tables(spark, stores, products, sales, warranty) -> Tables:
    """Tables of made-up rows; columns not given are null."""
    given = {"stores": stores, "products": products, "retail_sales": sales, "warranty": warranty, "category": []}
    frames = {}
    for name, rows in given.items():
        fields = SCHEMAS[name].fieldNames()
        frames[name] = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])
    return Tables(category=frames["category"], products=frames["products"], stores=frames["stores"], sales=frames["retail_sales"], warranty=frames["warranty"])


def test_exact_median_equals_percentile(spark):
    import random

    from shoplens.functions.ranking import exact_median

    rng = random.Random(5)
    cases = {
        "odd with repeats and nulls": [rng.choice([None, 0.1, 0.25, 0.5, 2.0]) for _ in range(201)],
        "even": [float(rng.randint(0, 40)) for _ in range(300)],
        "one value": [7.5],
        "two values": [1.0, 4.0],
        "all null": [None, None],
        "one hot value": [3.0] * 500 + [1.0, 9.0],
    }
    for label, values in cases.items():
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
        want = df.agg(F.percentile("x", 0.5).alias("m")).first()["m"]
        got = exact_median(df, "x").first()["median"]
        assert (got is None and want is None) or abs(got - want) < 1e-12, (label, got, want)
