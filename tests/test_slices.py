"""Windows computed on slices equal the plain windows over whole sequences."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import Order
from shoplens.functions.slices import group_medians, with_recent_rows, with_running_total


@pytest.fixture(scope="module")
def readings(spark):
    """Most rows are in one sequence; others have a null key, a single row or values that are null."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 60 + ["pair"] * 2 + ["one"]
    rows = [(k, i if i % 50 else None, i, rng.choice([None, 1, 2, 3])) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "key string, day int, id int, value int")


def spec():
    return Window.partitionBy("key").orderBy(F.col("day").desc_nulls_last(), "id")


ORDER = [Order("day", descending=True, nulls_first=False), Order("id")]


@pytest.mark.parametrize("slices", [1, 7, 150])
@pytest.mark.parametrize("back", [1, 5])
def test_recent_rows(readings, slices, back):
    def columns(w):
        return {"sum": F.sum("value").over(w.rowsBetween(-back, 0)), "last": F.lag("id", back).over(w)}

    got = with_recent_rows(readings, ["key"], ORDER, back, columns, slices)
    assert got.columns == ["key", "day", "id", "value", "sum", "last"]
    assert sorted(got.collect(), key=lambda r: r.id) == sorted(readings.withColumns(columns(spec())).collect(), key=lambda r: r.id)


@pytest.mark.parametrize("slices", [1, 7, 150])
def test_running_total(readings, slices):
    got = with_running_total(readings, ["key"], ORDER, "value", "total", slices)
    plain = F.coalesce(F.sum("value").over(spec().rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    assert {(r.id, r.total) for r in got.collect()} == {(r.id, r.total) for r in readings.withColumn("total", plain).collect()}


def test_empty_table(readings):
    none = readings.where("id < 0")
    assert with_recent_rows(none, ["key"], ORDER, 2, lambda w: {"n": F.count("id").over(w)}).count() == 0
    assert with_running_total(none, ["key"], ORDER, "value", "total").count() == 0


@pytest.mark.parametrize("slices", [1, 40])
def test_group_medians(readings, slices):
    got = group_medians(readings.withColumn("value", F.col("value") * F.col("id") % 37), ["key"], "value", "median", slices)
    want = readings.withColumn("value", F.col("value") * F.col("id") % 37).groupBy("key").agg(F.percentile("value", 0.5).alias("median"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.where("median IS NOT NULL").collect()))
