"""Predictions: they beat plain guesses on the year after, and know nothing of it."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from conftest import data_path
from pyspark.sql import functions as F

from shoplens.operators.predictions import claim_risk_scores, forecast_store_units
from shoplens.sources.tables import load_tables


@pytest.fixture(scope="module")
def larger(spark):
    return load_tables(spark, data_path("sf0.01"))


@pytest.mark.parametrize("year", [2021, 2023])
def test_claim_scores_beat_the_mean_rate(spark, larger, year):
    claims = larger.warranty.groupBy("sale_id").agg(F.min("claim_date").alias("first"))
    scored = claim_risk_scores(larger, f"{year}-12-31").join(claims, "sale_id", "left")
    scored = scored.select("claim_probability", F.coalesce(F.datediff("first", "sale_date") <= 365, F.lit(False)).cast("int").alias("y"))
    p, y = F.col("claim_probability"), F.col("y")
    loss, rate, n = scored.agg(F.avg(-F.log(F.when(y == 1, p).otherwise(1 - p))), F.avg("y"), F.count(F.lit(1))).first()
    plain = scored.agg(F.avg(-F.log(F.when(y == 1, rate).otherwise(1 - rate)))).first()[0]
    assert n > 5000 and loss < 0.99 * plain


def test_claim_scores_cover_every_new_line(tables):
    got = claim_risk_scores(tables)
    year = F.year("sale_date") == 2024
    assert got.count() == tables.sales.where(year).count()
    assert got.drop("claim_probability").exceptAll(tables.sales.where(year).drop("basket_id")).isEmpty()
    assert got.where("claim_probability IS NULL OR NOT claim_probability BETWEEN 0 AND 1").isEmpty()
    assert got.distinct().count() == got.drop("claim_probability").distinct().count()


def test_later_rows_change_no_prediction(tables):
    """Later sales and claims are left out here; the predictions stay as they were."""
    past = replace(tables, warranty=tables.warranty.where("claim_date <= '2023-12-31'"))
    assert sorted(map(repr, claim_risk_scores(past).collect())) == sorted(map(repr, claim_risk_scores(tables).collect()))
    past = replace(tables, sales=tables.sales.where("sale_date < '2024-01-01'"))
    assert sorted(map(repr, forecast_store_units(past).collect())) == sorted(map(repr, forecast_store_units(tables).collect()))


@pytest.mark.parametrize("last", ["2021-12-01", "2022-06-01", "2023-12-01"])
def test_forecast_beats_repeating_the_past_year(larger, last):
    day = dt.date.fromisoformat(last)
    monthly = larger.sales.groupBy("store_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("quantity").alias("q"))
    sold = {(r.store_id, r.month): r.q or 0 for r in monthly.collect()}
    rows = forecast_store_units(larger, last).collect()
    stores = {r.store_id for r in rows}
    first, end = (day.year * 12 + day.month + k for k in (0, 12))
    months = {dt.date(m // 12, m % 12 + 1, 1) for m in range(first, end)}
    assert {(r.store_id, r.month) for r in rows} == {(s, m) for s in stores for m in months} and len(rows) == 12 * len(stores)
    error = sum(abs(r.units - sold.get((r.store_id, r.month), 0)) for r in rows)
    year_before = lambda m: m.replace(year=m.year - 1)
    plain = sum(abs(sold.get((r.store_id, year_before(r.month)), 0) - sold.get((r.store_id, r.month), 0)) for r in rows)
    assert error < 0.9 * plain
