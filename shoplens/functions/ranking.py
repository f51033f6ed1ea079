"""Global ranks without funnelling every row through one task.

``RANK() OVER (ORDER BY x)`` with no partition makes Spark move all rows into a
single partition.  Here the rows are first reduced to one row per distinct
order key with its multiplicity, those keys are range-partitioned and sorted
across the cluster, and each key's rank is the number of rows ordered before
it: rows before it in its own range partition plus the totals of all earlier
partitions.  Only the per-partition totals (one row per partition) are ever
gathered, and the keys go back to the rows by an equi-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.workspace import checkpoint_root


@dataclass(frozen=True)
class Order:
    """One sort key: a column name, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    def expr(self, frame: DataFrame | None = None) -> Column:
        col = F.col(self.column) if frame is None else frame[self.column]
        nulls_first = self.descending if self.nulls_first is None else self.nulls_first
        if self.descending:
            return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
        return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def rank_table(
    df: DataFrame, order: list[Order], name: str = "rank", partitions: int | None = None, keep_counts: bool = False
) -> DataFrame:
    """One row per distinct order key of ``df`` with ``name``: 1 + the number of rows ordered before it.

    This is SQL ``RANK()`` over the whole frame, keyed by value; when the keys
    are unique it is also ``ROW_NUMBER()``.  With ``keep_counts`` the key's
    number of rows comes along as ``_rows``.  The sorted key table is
    checkpointed to the shared checkpoint folder so both passes over it see the
    same partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [o.column for o in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [o.expr() for o in order]

    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    laid_out = (
        counts.repartitionByRange(n_parts, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before_in_part = F.coalesce(
        F.sum("_rows").over(
            Window.partitionBy("_part").orderBy(*sort_exprs).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    part_totals = laid_out.groupBy("_part").agg(F.sum("_rows").alias("_part_rows"))
    # One row per range partition: a proven bound, so one task and a broadcast are safe.
    offsets = part_totals.select(
        "_part",
        F.coalesce(
            F.sum("_part_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        laid_out.withColumn("_before", before_in_part)
        .join(F.broadcast(offsets), "_part")
        .select(
            *keys,
            (F.lit(1) + F.col("_offset") + F.col("_before")).cast("bigint").alias(name),
            *(["_rows"] if keep_counts else []),
        )
    )


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One row ``median``: the interpolated median of the non-null values of ``column`` (null when none).

    Equal to Spark's ``percentile(column, 0.5)`` without gathering the values
    in one task: the distinct values are ranked by :func:`rank_table` with
    their multiplicities, so each covers a known range of sorted positions,
    and the two middle positions are picked out by a range filter.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_value"))
    ranks = rank_table(values, [Order("_value")], "_rank", keep_counts=True)
    n = values.agg(F.count(F.lit(1)).alias("_n"))
    first = F.col("_rank") - F.lit(1)
    last = first + F.col("_rows") - F.lit(1)

    def at(position: Column, name: str) -> DataFrame:
        return ranks.where((first <= position) & (position <= last)).agg(F.max("_value").alias(name))

    middle = (n.scalar() - F.lit(1)) / F.lit(2)
    lo, hi = F.floor(middle), F.ceil(middle)
    lower, upper = at(lo, "_lower").scalar(), at(hi, "_upper").scalar()
    # Interpolated as Spark's percentile does: weights (hi - middle) and (middle - lo).
    blend = F.when(lo == hi, lower).otherwise((hi - middle) * lower + (middle - lo) * upper)
    return n.select(F.when(F.col("_n") > 0, blend).alias("median"))


def attach_rank(df: DataFrame, ranks: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Join a :func:`rank_table` back to the rows it was computed from (null keys match null keys)."""
    renamed = ranks.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(name))
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(renamed[f"_k{i}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").select(df["*"], renamed[name])


def global_rank(df: DataFrame, order: list[Order], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: SQL ``RANK()`` over the whole frame in ``order``, computed without one big task."""
    return attach_rank(df, rank_table(df, order, name, partitions), [o.column for o in order], name)


def rank_tables(
    df: DataFrame, columns: list[str], descending: bool = True, nulls_first: bool | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Ranks of several numeric columns of ``df`` in one pass: rows ``(_measure, _value, _rank)``.

    Each column is ranked separately (SQL ``RANK()`` over the whole frame in
    the same direction); the columns are unpivoted into one long table and
    range-partitioned together, so one sort and one checkpoint serve them all.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_measure"), F.col(c).cast("double").alias("_value")) for c in columns])
        ).alias("_m")
    ).select("_m._measure", "_m._value")
    ranked = rank_table(
        long, [Order("_measure"), Order("_value", descending=descending, nulls_first=nulls_first)], "_rank", partitions
    )
    # rank_table counts rows ordered before each key across all measures; subtract the earlier measures' rows.
    per_measure = long.groupBy("_measure").agg(F.count(F.lit(1)).alias("_n"))
    before = per_measure.select(
        "_measure",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_measure").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_skip"),
    )
    # One row per ranked column: a proven bound.
    return ranked.join(F.broadcast(before), "_measure").select(
        "_measure", "_value", (F.col("_rank") - F.col("_skip")).cast("bigint").alias("_rank")
    )


def attach_ranks(df: DataFrame, ranks: DataFrame, names: dict[str, str]) -> DataFrame:
    """Join the ranks from :func:`rank_tables` back onto ``df``; ``names`` maps column to rank name."""
    out = df
    for column, name in names.items():
        one = ranks.where(F.col("_measure") == F.lit(column)).select(F.col("_value"), F.col("_rank").alias(name))
        out = out.join(one, out[column].cast("double").eqNullSafe(one["_value"]), "inner").drop("_value")
    return out
