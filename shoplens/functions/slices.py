"""Window functions over sequences of any length, computed on slices of them.

A Spark window gathers each of its partitions in one task, however long.  Here the rows are first
sorted across the cluster into slices of about equal size, and each slice gets what it needs of the
slices before it: their last rows, or their totals.  A sequence that holds a third of all rows is
thus worked on by a third of the tasks.

Within a sequence the sort order should tell rows apart.  Slices are numbered in a column ``_slice``
and stored in the session's checkpoint folder, so all passes over them see the same borders.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions.ranking import Order
from shoplens.sources.workspace import checkpoint_root


def _sort_into_slices(df: DataFrame, by: list[str], order: list[Order], slices: int | None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(name).asc_nulls_last() for name in by] + [o.expr() for o in order]
    return df.repartitionByRange(slices, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint()


def _join_small(df: DataFrame, small: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join a table of at most a few rows per slice; null keys match null keys."""
    renamed = small.withColumnsRenamed({name: f"_key_{name}" for name in keys})
    same = reduce(Column.__and__, [df[name].eqNullSafe(renamed[f"_key_{name}"]) for name in keys])
    return df.join(F.broadcast(renamed), same, how).drop(*(f"_key_{name}" for name in keys))


def with_recent_rows(
    df: DataFrame,
    by: list[str],
    order: list[Order],
    back: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    slices: int | None = None,
) -> DataFrame:
    """``df`` with window columns that look at most ``back`` rows back in their sequence.

    A sequence is made of the rows equal in the columns ``by`` (nulls are equal), sorted by ``order``.
    ``columns`` gets the window and returns the new columns by name, such as
    ``lambda w: {"last": F.lag("x").over(w)}``.
    """
    rows = _sort_into_slices(df, by, order, slices)
    # sequences that continue in a later slice: fewer than there are slices
    cut = rows.groupBy(*by).agg(F.min("_slice").alias("_from"), F.max("_slice").alias("_to")).where("_from < _to")
    newest_first = Window.partitionBy("_slice", *by).orderBy(*(_reverse(o).expr() for o in order))
    last_rows = (
        _join_small(rows, cut.select(*by), by, "left_semi")
        .withColumn("_age", F.row_number().over(newest_first))
        .where(F.col("_age") <= back)
        .groupBy("_slice", *by)
        .agg(F.sort_array(F.collect_list(F.struct("_age", F.struct(*df.columns).alias("row")))).alias("_last"))
    )
    # each slice holds a row of the sequence at least, so no more than ``back`` slices are needed
    earlier = Window.partitionBy(*by).orderBy(F.desc("_slice")).rowsBetween(1, back)
    carried = (
        last_rows.withColumn("_before", F.flatten(F.collect_list("_last").over(earlier)))
        .select("_slice", F.inline(F.slice("_before", 1, back)))
        .select("row.*", "_slice", F.lit(True).alias("_carried"))
    )
    window = Window.partitionBy("_slice", *by).orderBy(*(o.expr() for o in order))
    framed = rows.withColumn("_carried", F.lit(False)).unionByName(carried).withColumns(columns(window))
    return framed.where(~F.col("_carried")).drop("_carried", "_slice")


def _reverse(order: Order) -> Order:
    nulls_first = order.descending if order.nulls_first is None else order.nulls_first
    return Order(order.column, not order.descending, not nulls_first)


def with_running_total(
    df: DataFrame, by: list[str], order: list[Order], value: str, name: str, slices: int | None = None
) -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` over a row and all rows before it in its sequence.

    Sequences are as in :func:`with_recent_rows`; null values count as 0.
    """
    rows = _sort_into_slices(df, by, order, slices)
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("_slice", *by)
        .agg(F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
        .select("_slice", *by, F.sum("_sum").over(earlier).alias("_before"))
        .where(F.col("_before").isNotNull())  # one row at most for each border between slices
    )
    so_far = Window.partitionBy("_slice", *by).orderBy(*(o.expr() for o in order))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum(value).over(so_far), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    return _join_small(rows, before, ["_slice", *by], "left").withColumn(name, total).drop("_before", "_slice")


def group_medians(df: DataFrame, by: list[str], value: str, name: str, slices: int | None = None) -> DataFrame:
    """One row per group of the columns ``by`` with ``name``, the interpolated median of its non-null values.

    Equal values are counted first, and running totals of the counts tell which
    values are in the middle, so no task holds a whole group.  Groups without a
    value are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = with_running_total(counts, by, [Order(value)], "_rows", "_through", slices)
    sizes = ranked.groupBy(*by).agg(F.sum("_rows").alias("_n")).withColumnsRenamed({key: f"_of_{key}" for key in by})
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in by])
    # the middle rows, which are one if the group's size is odd
    holds = lambda row: (F.col("_through") - F.col("_rows") < row) & (row <= F.col("_through"))
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = ranked.join(sizes, same).where(holds(lower) | holds(upper))
    return middle.groupBy(*by).agg(((F.min(value) + F.max(value)) / 2).alias(name))
