"""Lines that repeat earlier lines of the corpus, exactly or nearly.

An exact set-similarity join over the lines' shingles.  Each line's shingles are ordered from rare
to common, and two lines can be similar only if they share one of their first few.  Lengths,
positions of the shared shingle and parity sketches rule out most pairs; the rest are verified by
their Jaccard similarity.  Lines with equal shingles are one set in the join.  A set is first
compared with the earliest of each list it is in, and only sets that match none of those are
compared with the rest, so large groups of near-equal lines cost about their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import unused_name
from shoplens.llm.near_copies import ShingleSets, may_link, sent, similar_pairs
from shoplens.llm.rarity import BUCKETS, load_rows, rank_classes, total_loads
from shoplens.llm.words import distinct, find_words, first_time, mix, raw_bytes, shingles, sort_within, text_slices

_BITS = 44


class LineSets(ShingleSets):
    """Shingle sets of the lines with words of several texts; ``row`` and ``line`` say where they stand."""

    def __init__(self, column: pa.Array, n: int):
        data, offsets = raw_bytes(column)
        bounds = np.unique(np.concatenate([offsets, np.flatnonzero(data == ord("\n")) + 1]))
        words = find_words(column, breaks=bounds)
        used, piece = np.unique(words.text, return_inverse=True)
        words.text, words.offsets = piece, np.zeros(len(used) + 1, np.int64)
        self._fill(*distinct(*shingles(words, n), bits=_BITS), len(used))
        self.row = np.searchsorted(offsets, bounds[used], "right") - 1
        self.line = used - np.searchsorted(bounds, offsets)[self.row]

    def buckets(self) -> np.ndarray:
        return (self.value >> np.uint64(_BITS - 18)).astype(np.int64)


def _lines(n: int):
    """Where each line stands and its set, and at the end the task's shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads, names = np.zeros(BUCKETS, np.int64), ["id", "line", "set_id", "size", "bits", "part", "counts"]
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                sets = LineSets(column, n)
                loads += np.bincount(sets.buckets(), minlength=BUCKETS)
                ids = batch.column(0).take(pa.array(sets.row + at))
                own = [pa.array(x) for x in (sets.line, sets.id, sets.size, sets.sketches(1)[:, 0])]
                yield pa.record_batch([ids, *own, pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.binary())], names)
        parts, counts = load_rows(loads)
        none = pa.nulls(len(parts), pa.int64())
        yield pa.record_batch([none] * 5 + [pa.array(parts), pa.array(counts, pa.binary())], names)

    return run


def _prefixes(n: int, percent: int, classes):
    """The rarest shingles of each set, with their place and the set's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = classes.value, np.empty(0, np.int64)
        for batch in batches:
            for _, column in text_slices(batch.column(1)):
                sets = LineSets(column, n)
                new, seen = first_time(sets.id, seen)
                use = new[sets.text]
                text, hashed = sets.text[use], mix(sets.value[use])
                # rarest first: class of the bucket, then the hash
                _, ordered = sort_within(text, (rank[sets.buckets()[use]] << np.uint64(34)) | (hashed >> np.uint64(30)), _BITS)
                place, size = np.arange(len(text)) - np.searchsorted(text, text), sets.size[text]
                front = place <= size + (-size * percent // 100)
                yield pa.record_batch(
                    [pa.array(mix(ordered[front]).view(np.int64)), pa.array(sets.id[text[front]]), pa.array((place[front] << 32) | size[front])],
                    ["key", "set_id", "place"],
                )

    return run


def repeated_lines(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Lines whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more with an earlier line.

    Lines are parted by line feeds and ordered by document id, then by place in the text.  Returns
    ``id``, ``line`` (from 0) and the earlier line found, ``first_id`` and ``first_line``.  Case of
    A-Z does not count; a line of fewer words than a shingle is one shingle.  Lines without words,
    null texts and rows with a null id take no part.
    """
    texts = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    profile = texts.mapInArrow(_lines(words), "id long, line long, set_id long, size long, bits long, part long, counts binary").checkpoint()
    lines = profile.where("part is null").select("id", "line", "set_id")
    sets = profile.where("part is null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.min(F.struct("id", "line")).alias("first"), F.min("size").alias("size"), F.min("bits").alias("bits")
    ).checkpoint()
    classes = texts.sparkSession.sparkContext.broadcast(rank_classes(total_loads(profile.where("part is not null").select("part", "counts"))))

    keys = texts.mapInArrow(_prefixes(words, percent, classes), "key long, set_id long, place long").persist(StorageLevel.DISK_ONLY)
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high").select("key").checkpoint()
    lists = keys.join(sent(shared), "key").distinct().checkpoint()
    keys.unpersist()
    lists = lists.withColumn("place", F.expr("place >> 32")).join(sets, "set_id").checkpoint()

    def matches(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, texts, sets, lambda column: LineSets(column, words), percent)

    a, b = lists.alias("a"), lists.alias("b")
    room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    fits = may_link(percent, ["bits"]) & (room * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size")))
    earliest = lists.groupBy("key").agg(F.min(F.struct("first", "set_id", "size", "place", "bits")).alias("b")).select("key", "b.*").alias("b")
    ends = [F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")]
    found = matches(a.join(earliest, (F.col("a.key") == F.col("b.key")) & (F.col("b.first") < F.col("a.first")) & fits).select(ends))
    open_sets = lists.join(found.select(F.col("a").alias("set_id")).distinct(), "set_id", "left_anti").alias("a")
    found = found.union(matches(open_sets.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("b.first") < F.col("a.first")) & fits).select(ends)))

    similar = found.join(sets.select(F.col("set_id").alias("b"), "first"), "b").groupBy(F.col("a").alias("set_id")).agg(F.min("first").alias("similar"))
    firsts = sets.join(similar, "set_id", "left").select("set_id", F.least("first", "similar").alias("first"))
    repeated = lines.join(firsts, "set_id").where("struct(id, line) > first")
    return repeated.select("id", "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"))


def drop_lines(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``text`` and any others) without the lines (``id``, ``line``) of ``repeated``."""
    key, gone = (unused_name(name, texts.columns) for name in ("id", "gone"))
    lines = repeated.groupBy(F.col("id").alias(key)).agg(F.collect_set(F.col("line").cast("int")).alias(gone))
    kept = F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains(gone, i))
    joined = texts.join(lines, F.col("doc_id") == F.col(key), "left")
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).select(texts.columns)
