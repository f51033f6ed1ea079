"""Column expressions shared by the analyses.

All are built from Spark built-ins so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 12, 31)

# Labels of the three price bands: under 500, 500 to 1000 inclusive, the rest.
BAND_LOW = "Less Expenses Product"
BAND_MID = "Mid Range Product"
BAND_HIGH = "Expensive Product"

# Fraud-log reasons of the claim trigger, in precedence order.
REASON_LATE = "Claim filed after warranty period"
REASON_EXCESSIVE = "Excessive claims for single purchase"


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalise an ``as_of`` argument to a date; ``None`` means the default."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period_start(as_of: dt.date | str | None, years: int) -> Column:
    """First day of the trailing period: ``as_of`` minus ``years`` years, clamped to month end.

    Built from literals only, so Catalyst folds it to a constant and the
    comparison is pushed into the Parquet scan.
    """
    return F.add_months(F.lit(as_date(as_of)), -12 * int(years))


def month_range(col: str, year: int, month: int) -> Column:
    """Half-open date range test for one calendar month (pushes down; ``month()`` would not)."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def year_range(col: str, year: int) -> Column:
    """Half-open date range test for one calendar year."""
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def exact_percent(numerator: Column, denominator: Column, places: int) -> Column:
    """100 * numerator / denominator rounded half away from zero, from the exact ratio.

    Counts are carried as decimals, so the multiplication happens before the
    division and no binary fraction is rounded.  A zero denominator gives null.
    """
    num = numerator.cast("decimal(20,0)") * F.lit(100)
    den = F.nullif(denominator.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(num / den, places).cast("double")


def exact_growth(current: Column, last: Column, places: int) -> Column:
    """100 * (current - last) / last rounded half away from zero; null when last is 0.

    Revenue sums are whole or half currency units, exact as decimal(22,2).
    """
    cur = current.cast("decimal(22,2)")
    prev = F.nullif(last.cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
    return F.round((cur - prev) * F.lit(100) / prev, places).cast("double")


def weekday_name(col: str) -> Column:
    """English weekday name padded with blanks to 9 characters, such as ``'Monday   '``."""
    return F.rpad(F.date_format(F.col(col), "EEEE"), 9, " ")


def price_band(price: Column, low: float = 500, high: float = 1000) -> Column:
    """Price band label: under ``low``, ``low`` to ``high`` inclusive, else (null too) high."""
    return (
        F.when(price < F.lit(low), F.lit(BAND_LOW))
        .when(price.between(F.lit(low), F.lit(high)), F.lit(BAND_MID))
        .otherwise(F.lit(BAND_HIGH))
    )


def price_tier(price: Column, lo: float = 0, hi: float = 3000, tiers: int = 6) -> Column:
    """Equal-width bucket of ``price``: 0 below ``lo``, ``tiers + 1`` from ``hi`` up, null for null."""
    inner = F.lit(1) + F.floor(F.lit(float(tiers)) * (price - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return (
        F.when(price < F.lit(float(lo)), F.lit(0))
        .when(price >= F.lit(float(hi)), F.lit(tiers + 1))
        .otherwise(inner)
        .cast("bigint")
    )


def round_half_up_count(value: Column, share: float) -> Column:
    """``value * share`` rounded half away from zero, computed in decimal."""
    return F.round(value.cast("decimal(20,0)") * F.lit(Decimal(str(share))), 0).cast("bigint")


def quantise(col: Column, places: int = 9) -> Column:
    """Round a double to ``places`` decimals so summation order cannot split ties."""
    return F.round(col, places)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row aggregate ``one_row`` added as a scalar subquery.

    Spark evaluates the aggregate once, before the main plan, and uses its
    values as constants: no join and no copy of ``df`` is needed.
    """
    value = one_row.select(F.struct(*one_row.columns)).scalar()
    return df.withColumns({name: value[name] for name in one_row.columns})
