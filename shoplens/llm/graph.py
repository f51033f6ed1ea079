"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``node``, ``component``: the smallest node that links reach, for every linked node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller
    ones, are linked to the smallest neighbour.  Rows never exceed the links, and a node with very
    many links is only ever reduced to a minimum, so it needs no task of its own.  Links with a
    null end and links of a node to itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("node"), "least").union(least)
        edges = small.where("node != least").distinct().toDF("high", "low").checkpoint()
        before, mark = mark, _mark(edges)
        if before == mark:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
