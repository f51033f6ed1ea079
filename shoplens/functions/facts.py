"""Reductions of the two fact tables that several analyses share.

The claim side is always reduced to one row per ``sale_id`` before it meets the
sales lines, so a sale with many claims never fans out in a shuffle: the
analyses that must count a line once per claim multiply by the claim count
instead of repeating the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Claims that a task sorts or holds at once, about 40 MB.
CLAIMS_PER_TASK = 250_000


def claims_per_sale(warranty: DataFrame, status: str | None = None, where: Column | None = None) -> DataFrame:
    """One row per non-null ``sale_id`` named by claims: ``n_claims`` and, with ``status``, ``n_status``.

    Partial aggregation runs before the shuffle, so a hot ``sale_id`` costs one
    row per map task.
    """
    w = warranty.where(F.col("sale_id").isNotNull())
    if where is not None:
        w = w.where(where)
    aggs = [F.count(F.lit(1)).alias("n_claims")]
    if status is not None:
        aggs.append(F.count_if(F.col("repair_status") == F.lit(status)).alias("n_status"))
    return w.groupBy("sale_id").agg(*aggs)


def lines_with_claims(sales: DataFrame, warranty: DataFrame, status: str | None = None) -> DataFrame:
    """Sales lines with ``k``, the number of claims naming their ``sale_id`` (0 if none).

    A line with ``k`` claims stands for ``k`` joined pairs, or one unmatched
    pair when ``k`` is 0.
    """
    per_sale = claims_per_sale(warranty, status)
    out = sales.join(per_sale, "sale_id", "left").withColumn("k", F.coalesce(F.col("n_claims"), F.lit(0)))
    if status is not None:
        out = out.withColumn("k_status", F.coalesce(F.col("n_status"), F.lit(0)))
    return out.drop("n_claims", "n_status")


def pairs(k: Column) -> Column:
    """Rows a line contributes to ``sales LEFT JOIN warranty``: max(k, 1)."""
    return F.greatest(k, F.lit(1))


def revenue(quantity: Column, price: Column) -> Column:
    """Line revenue: quantity times the current list price."""
    return quantity * price


def claimed_lines(sales: DataFrame, warranty: DataFrame) -> DataFrame:
    """Sales lines whose sale some claim names.

    Only the sale ids of the claims are held in memory, :data:`CLAIMS_PER_TASK`
    at a time; the far more numerous sales lines pass by them unsorted.
    """
    parts = parts_of(warranty, CLAIMS_PER_TASK)
    named = warranty.where(F.col("sale_id").isNotNull()).select("sale_id").repartition(parts, "sale_id").distinct()
    return sales.repartition(parts, "sale_id").join(named.hint("shuffle_hash"), "sale_id")


def parts_of(rows: DataFrame, per_part: int = 1_000_000) -> int:
    """Into how many parts to deal ``rows`` so that each holds about ``per_part``, however large the table is.

    There are at least as many as tasks can run at once.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // per_part + 1)
