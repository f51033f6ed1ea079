"""Packing token sequences of documents into as few training sequences as possible.

Best-two-fit looks only at lengths, and there are no more lengths than tokens in a sequence.  So
the bins are planned over the histogram of lengths: a planned bin is repeated as often as the
counts allow.  Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import ENCODED_BYTES, run_encoder
from shoplens.llm.words import text_slices

END = np.array([1], np.uint32).tobytes()


def _pieces(path: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(path)
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            for at, column in text_slices(batch.column(1), ENCODED_BYTES, ENCODED_BYTES):
                doc, rows = batch.column(0).slice(at, len(column)).to_pylist(), []
                for i, ids in enumerate(encoder.encode(column)):
                    ids += END
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[start : start + 4 * size]
                        rows.append((doc[i], piece, start // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], names)
        pa.default_memory_pool().release_unused()  # the worker may go on with other tasks

    return run


def plan_bins(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Best-two-fit over a histogram: (repeats, lengths in the bin) for each planned bin.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is a bin's size.  A bin
    starts with the longest piece left and takes the longest that fits until none does.  Then its
    smallest piece gives way to the two unpacked pieces that fill the gap it leaves best, if they
    fill more of it.
    """
    left, size, bins = counts.astype(np.int64), len(counts) - 1, []
    lengths = np.arange(size + 1)

    def longest() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    fits = longest()
    while fits[size]:
        content, gap = [], size
        while fits[gap]:
            n = int(fits[gap])
            content.append(n)
            left[n] -= 1
            gap -= n
            if not left[n]:
                fits = longest()
        small, room = content[-1], gap + content[-1]
        first = np.flatnonzero(left[: room + 1])
        if gap and len(first):
            second = fits[room - first]
            second = np.where((second == first) & (left[first] < 2), fits[np.maximum(np.minimum(first - 1, room - first), 0)], second)
            both = np.where(second > 0, first + second, 0)
            best = int(both.argmax())
            if both[best] > small:
                pair = [int(first[best]), int(second[best])]
                content[-1:] = sorted(pair, reverse=True)
                left[small] += 1
                np.subtract.at(left, pair, 1)
        used, need = np.unique(content, return_counts=True)
        more = int((left[used] // need).min())
        left[used] -= more * need
        bins.append((more + 1, content))
        fits = longest()
    return bins


def _place(slots: tuple[np.ndarray, ...]):
    key, repeats, sequence, offset = slots

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.searchsorted(key, _key(length, rank), "right") - 1
            within = rank - (key[slot] & _RANK)
            columns = [*batch.columns[:5], pa.array(sequence[slot] + within % repeats[slot]), pa.array(offset[slot] + within // repeats[slot] * length)]
            yield pa.record_batch(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    return run


_RANK = (1 << 46) - 1


def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (length << 46) | rank


def _slots(bins: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """Per bin and length: first rank, repeats, first sequence number and offset in the sequence."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for repeats, content in bins:
        offset = 0
        for length in dict.fromkeys(content):
            count = content.count(length)
            rows.append(((length << 46) | rank.get(length, 0), repeats, sequence, offset))
            rank[length] = rank.get(length, 0) + count * repeats
            offset += count * length
        sequence += repeats
    return tuple(np.array(x, np.int64) for x in zip(*sorted(rows))) if rows else (np.empty(0, np.int64),) * 4


def pack_documents(texts: DataFrame, path: str, size: int = 4096) -> DataFrame:
    """Encode, cut and pack every document of ``texts`` (``doc_id``, ``text``); one row per piece.

    ``path`` names the tokenizer file.  Each document ends with token 1; a null or empty text is that
    token alone.  Documents longer than ``size`` tokens are cut into pieces of that size and a rest.
    Returns ``doc_id``, ``piece``, ``start`` and ``length`` in tokens, ``ids_crc32``, ``sequence_id``
    and the ``offset`` in that sequence; sequences have no gaps.
    """
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long"
    pieces = texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(path, size), schema).checkpoint()
    pieces = pieces.withColumn("part", F.spark_partition_id())
    parts = pieces.groupBy("part", "length").count()
    counts = np.zeros(size + 1, np.int64)
    for length, count in parts.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order).cast("long") - 1).join(parts, ["part", "length"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    placed = ranked.mapInArrow(_place(_slots(plan_bins(counts))), f"{schema}, sequence_id long, offset long")
    return placed.withColumn("piece", F.col("piece").cast("int"))
