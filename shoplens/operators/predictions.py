"""Predictions learned from the past: the claims that new sales will bring, and the units that stores will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import as_date, with_scalars
from shoplens.sources.tables import SALES_COLUMNS, Tables

#: Days after the sale within which a claim counts.
CLAIM_DAYS = 365


def _known_lines(t: Tables, as_of: dt.date) -> DataFrame:
    """Lines sold up to ``as_of``: how old they are, at most a year, and after how many days the first claim known by then came."""
    first = (
        t.warranty.where(F.col("sale_id").isNotNull() & (F.col("claim_date") <= F.lit(as_of)))
        .groupBy("sale_id")
        .agg(F.min("claim_date").alias("first_claim"))
    )
    lag = F.datediff("first_claim", "sale_date")
    return (
        t.sales.where(F.col("sale_date") <= F.lit(as_of))
        .join(first, "sale_id", "left")
        .select(
            "product_id",
            "store_id",
            F.least(F.datediff(F.lit(as_of), "sale_date"), F.lit(CLAIM_DAYS)).alias("age"),
            F.when(lag <= CLAIM_DAYS, F.greatest(lag, F.lit(0))).alias("lag"),
        )
    )


def _claims_shown(lines: DataFrame) -> DataFrame:
    """For each age in days, the share of a year's claims that lines show by then, from lines at least a year old."""
    spark = lines.sparkSession
    seen = lines.where((F.col("age") == CLAIM_DAYS) & F.col("lag").isNotNull()).groupBy("lag").agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(CLAIM_DAYS + 1).select(F.col("id").cast("int").alias("age"))
    by_age = Window.orderBy("age")  # one row per day of a year
    shown = days.join(seen, F.col("age") == F.col("lag"), "left").select(
        "age", F.sum("n").over(by_age).alias("so_far"), F.sum("n").over(Window.partitionBy()).alias("all")
    )
    return shown.select("age", F.coalesce(F.col("so_far") / F.col("all"), F.when(F.col("all") > 0, 0.0), F.lit(1.0)).alias("shown"))


def claim_rates(t: Tables, as_of: dt.date, prior_lines: float, prior_claims: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Chance of a claim within a year: overall, per product, and how much more or less often each store has one.

    A line sold less than a year before ``as_of`` counts by the share of a year's claims
    that lines of its age show, so products launched lately have a rate too.  The rate of a product with few
    lines is drawn towards that of its category, and that towards the overall rate, as if ``prior_lines``
    more lines had been sold at it.  A store's claims are compared with those that its products lead to
    expect, drawn towards these as if ``prior_claims`` more had come as expected.
    """
    lines = _known_lines(t, as_of)
    sold = (
        lines.groupBy("product_id", "store_id", "age")
        .agg(F.count(F.lit(1)).alias("n"), F.count("lag").alias("claims"))
        .join(F.broadcast(_claims_shown(lines)), "age")
        .groupBy("product_id", "store_id")
        .agg(F.sum(F.col("n") * F.col("shown")).alias("lines"), F.sum("claims").alias("claims"))
    )
    totals = [F.sum("lines").alias("lines"), F.sum("claims").alias("claims")]
    overall = sold.agg(((F.coalesce(F.sum("claims"), F.lit(0)) + 1) / (F.coalesce(F.sum("lines"), F.lit(0)) + 20)).alias("overall"))

    def drawn(towards: str) -> Column:
        sum_of = lambda name: F.coalesce(F.col(name), F.lit(0))
        return (sum_of("claims") + F.lit(prior_lines) * F.col(towards)) / (sum_of("lines") + F.lit(prior_lines))

    per_product = t.products.select("product_id", "category_id").join(sold.groupBy("product_id").agg(*totals), "product_id", "full")
    categories = with_scalars(per_product.groupBy("category_id").agg(*totals), overall).select(
        F.col("category_id").alias("of_category"), drawn("overall").alias("category_rate")
    )
    products = per_product.join(categories, F.col("category_id").eqNullSafe(F.col("of_category"))).select(
        "product_id", drawn("category_rate").alias("product_rate")
    )
    stores = (
        sold.join(products, "product_id")
        .groupBy("store_id")
        .agg(F.sum("claims").alias("claims"), F.sum(F.col("lines") * F.col("product_rate")).alias("expected"))
        .select("store_id", ((F.col("claims") + prior_claims) / (F.col("expected") + prior_claims)).alias("store_factor"))
    )
    return overall, products, stores


def claim_risk_scores(
    t: Tables, as_of: dt.date | str = "2023-12-31", prior_lines: float = 50, prior_claims: float = 300
) -> DataFrame:
    """Lines sold in the year after ``as_of`` with the chance of a claim within a year of the sale.

    The chance is the product's claim rate times the store's factor (see :func:`claim_rates`), learned
    from sales and claims up to ``as_of`` only.  Products without sales so far get their category's
    rate, unknown ones the overall rate; unknown stores change nothing.
    """
    as_of = as_date(as_of)
    overall, products, stores = claim_rates(t, as_of, prior_lines, prior_claims)
    new = t.sales.where((F.col("sale_date") > F.lit(as_of)) & (F.col("sale_date") <= F.add_months(F.lit(as_of), 12)))
    chance = F.coalesce("product_rate", "overall") * F.coalesce("store_factor", F.lit(1.0))
    return with_scalars(new.join(products, "product_id", "left").join(stores, "store_id", "left"), overall).select(
        *[name for name in SALES_COLUMNS if name != "basket_id"],
        F.greatest(F.lit(0.0001), F.least(F.lit(0.9999), chance)).alias("claim_probability"),
    )


def forecast_store_units(t: Tables, last_month: dt.date | str = "2023-12-01", years: int = 5) -> DataFrame:
    """Units that each store will sell in each of the 12 months after ``last_month``.

    The seasons and the trend come from all stores: a month's share of a year's lines, over up to
    ``years`` whole years back, and the growth of lines over the past year, half of which (its root) is
    carried on.  A store's level is the mean of its past 12 months without the seasons; the two highest
    and the two lowest months are left out, so a bulk order or a closed month does not repeat itself.
    Stores are those with a line in the past year.
    """
    last = as_date(last_month)
    back = F.lit(last.year * 12 + last.month) - (F.year("sale_date") * 12 + F.month("sale_date"))
    lines = t.sales.withColumn("back", back).where(F.col("back").between(0, 12 * years - 1))
    monthly = lines.groupBy("store_id", "back").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))

    # one row per past year, the latest first, with the lines of its months, the last month first
    months = [F.coalesce(F.sum(F.when(F.col("back") % 12 == k, F.col("lines"))), F.lit(0)) for k in range(12)]
    per_year = monthly.groupBy(F.floor(F.col("back") / 12).alias("year")).agg(F.array(*months).alias("months"), F.sum("lines").alias("all"))
    whole = F.when(~F.array_contains("months", 0), F.col("months"))
    in_year = lambda year: F.sum(F.when((F.col("year") == year) & whole.isNotNull(), F.col("all")))
    growth = F.coalesce(F.sqrt(in_year(0) / in_year(1)), F.lit(1.0))
    seasons = F.array(*(F.coalesce(12 * F.sum(whole[k]) / F.sum(F.when(whole.isNotNull(), F.col("all"))), F.lit(1.0)) for k in range(12)))
    shared = per_year.agg(seasons.alias("seasons"), growth.alias("growth"))

    past = monthly.where((F.col("back") < 12) & F.col("store_id").isNotNull())
    units = [F.coalesce(F.sum(F.when(F.col("back") == k, F.col("units"))), F.lit(0)) for k in range(12)]
    stores = with_scalars(past.groupBy("store_id").agg(F.array(*units).alias("units")), shared)
    levels = F.array_sort(F.zip_with("units", "seasons", lambda u, s: u / s))
    level = F.aggregate(F.slice(levels, 3, 8), F.lit(0.0), lambda total, x: total + x) / 8
    return stores.select("store_id", "growth", level.alias("level"), F.posexplode("seasons").alias("back", "season")).select(
        "store_id",
        F.add_months(F.lit(last.replace(day=1)), 12 - F.col("back")).alias("month"),
        F.greatest(F.lit(0.0), F.col("level") * F.col("season") * F.col("growth")).alias("units"),
    )
