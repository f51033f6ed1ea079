"""Mix text sources to target weights.

Each source has a budget of words.  Whole epochs of a source come first: every document is taken as
often as the budget covers the source.  The rest of the budget goes to documents drawn by weighted
sampling without replacement: a document's key is an exponential random number divided by its quality
weight, and documents are taken in the order of their keys, so better ones tend to come first.  The
last one is cut where the budget ends, so a source gives its target to the word.

All of it runs on DataFrame functions.  Random numbers are hashes of document ids, so reruns agree.
A text without words, or null, has size 0 and gives nothing.  A null source is a source of its own.
Documents with the same id have the same random number; none of them is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import Order
from shoplens.functions.slices import with_running_total
from shoplens.sources.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: Source tables of up to so many rows are sent to all tasks; larger ones are joined by shuffling.
BROADCAST_SOURCES = 100_000


def letter_share(text: str) -> Column:
    """Share of letters among the characters of a text that are not white space, at least 0.01: a plain measure of quality."""
    visible = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.01), F.coalesce(F.try_divide(letters, visible), F.lit(0.0)))


def source_targets(sources: DataFrame, weights: list[float], share: float, most_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, the words that each gives to the mix.

    Sources in the order of their names, null last, weigh as in ``weights``, which repeats.  They share
    ``share`` times all words by weight.  None gives more than ``most_epochs`` times its size; what is
    above goes to the others by weight.  A window here runs over one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weighted = sources.withColumn("no", F.row_number().over(by_name)).select(
        "source",
        "source_size",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("no") - 1) % len(weights) + 1).alias("weight"),
        (F.lit(float(most_epochs)) * F.col("source_size")).alias("cap"),
    )
    # Sources reach their caps in this order as the common level of words per weight rises.  A source's
    # own level holds if those before it are at their caps and the others share what is left; the
    # highest of these levels is where all words are given out.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    all_words = F.sum("source_size").over(Window.partitionBy())
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.lit(float(share)) * all_words - capped) / sharing)
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(Window.partitionBy()))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    most_epochs: float = 2,
    quality: Column | None = None,
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of each document (columns ``text`` and ``source``).

    One row per document: its id, ``source``, ``size`` in words, ``source_size``, ``target`` of its
    source (see :func:`source_targets`) and ``taken``, repeats counted.  ``quality`` is a positive
    weight (default :func:`letter_share`).
    """
    checkpoint_root(docs.sparkSession)
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    sized = docs.select(
        F.col(id_col).alias("id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(random) / (letter_share("text") if quality is None else quality)).alias("key"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sources, weights, share, most_epochs).withColumnRenamed("source", "name").checkpoint()
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)

    ordered = with_running_total(sized, ["source"], [Order("key"), Order("id"), Order("size")], "size", "so_far")
    words = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0))
    rest = words - epochs * F.col("source_size") - (F.col("so_far") - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return ordered.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_texts(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The texts of a mix: one row per copy of a document, numbered by ``copy`` from 0, the last cut to the words taken.

    ``mix`` comes from :func:`mix_sources`.  Ids must tell documents apart; those without one are left out.
    """
    taken = mix.where("taken > 0").select(F.col(id_col).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = F.sequence(F.lit(0), F.floor((F.col("_taken") - 1) / F.col("_size")).cast("int"))
    words = F.least(F.col("_size"), F.col("_taken") - F.col("copy") * F.col("_size"))
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, words.cast("int")), "")
    return (
        docs.join(taken, docs[id_col] == taken["_id"])
        .withColumn("copy", F.explode(copies))
        .withColumn("text", F.when(words < F.col("_size"), first).otherwise(F.col("text")))
        .drop("_id", "_size", "_taken")
    )
