"""Draw the documents that look most like a target corpus, by importance resampling.

A text's features are its runs of a few words, hashed to buckets.  A bucket's gain is the logarithm of
how much more common it is in the target than in all documents; a document's weight is the sum of its
gains.  With a Gumbel random number added to each weight, the highest scores are a sample without
replacement.  The scores are put in order by a radix sort that is spread over the cluster.

A null text has no words.  An empty target makes all gains alike.  Documents without an id take part;
their order among equal scores is arbitrary, as is that of repeated rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import raw_bytes, text_slices
from shoplens.sources.workspace import checkpoint_root

#: Longer words are hashed one by one.
LONG_WORD = 64

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters, digits and all bytes of characters beyond ASCII make up words.
_IN_WORD = np.isin(_LOWER, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)) | (_BYTES >= 128)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _extend_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of strings that continue those of ``crc`` by the byte ranges of ``data``."""
    size = end - start
    order = np.argsort(-np.minimum(size, LONG_WORD + 1), kind="stable")
    start, size = start[order], size[order]
    longer = len(size) - np.searchsorted(size[::-1], np.arange(LONG_WORD + 1), "right")
    state = ~crc[order]
    n_long = int(longer[LONG_WORD])
    for k in range(LONG_WORD):
        live = slice(n_long, int(longer[k]))
        if live.start >= live.stop:
            break
        state[live] = _CRC[(state[live] ^ data[start[live] + k]) & 255] ^ (state[live] >> 8)
    for i in range(n_long):
        state[i] = ~np.uint32(zlib.crc32(data[start[i] : start[i] + size[i]].tobytes(), int(~state[i])))
    out = np.empty_like(state)
    out[order] = ~state
    return out


def text_features(column: pa.Array, buckets: int, most_words: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every feature in a large_binary column, and the words in each text."""
    data, offsets = raw_bytes(column)
    data = _LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    texts, found = [], []
    crc = np.zeros(len(start), np.uint32)
    blank, zero = np.frombuffer(b" ", np.uint8), np.zeros(len(start), np.int64)
    for k in range(min(most_words, len(start))):
        n = len(start) - k  # runs that begin at one of the first n words
        crc = crc[:n]
        if k:
            crc = _extend_crc(crc, blank, zero[:n], zero[:n] + 1)
        crc = _extend_crc(crc, data, start[k:], end[k:])
        whole = text[:n] == text[k:]
        texts.append(text[:n][whole])
        found.append(crc[whole] % np.uint32(buckets))
    none = np.empty(0, np.int64)
    words = np.bincount(text, minlength=len(column))
    return np.concatenate([none, *texts]), np.concatenate([none, *found]).astype(np.int64), words


def bucket_counts(texts: DataFrame, buckets: int, most_words: int) -> np.ndarray:
    """How many features of all texts are in each bucket.  Each task sends its totals only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, column in text_slices(batch.column(0)):
                total += np.bincount(text_features(column, buckets, most_words)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the source, each count raised by 1."""
    n = len(source)
    all_source, all_target = float(source.sum() + n), float(target.sum() + n)
    ratio = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, most_words: int, id_col: str = "doc_id") -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight`` of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for begin, column in text_slices(batch.column(1)):
                rows = slice(begin, begin + len(column))
                text, bucket, words[rows] = text_features(column, len(gains), most_words)
                features[rows] = np.bincount(text, minlength=len(column))
                # sums of integers below 2^53 are exact
                weights[rows] = np.bincount(text, gains[bucket], len(column)).astype(np.int64)
            columns = [batch.column(0), *(pa.array(x) for x in (words, features, weights))]
            yield pa.record_batch(columns, [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(weigh, f"{id_col} {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """A Gumbel random number in thousandths, from a hash of the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000) * F.log(-F.log(uniform)))


def radix_order(
    df: DataFrame, keys: dict[str, bool], name: str = "position", digit_bits: int = 12, blocks: int | None = None
) -> DataFrame:
    """``df`` with ``name``: the place, from 0, of each row in the order of integer columns.

    ``keys`` maps the columns, the first one foremost, to whether they fall.  The sort goes through the
    digits of the keys, the last one first.  In each pass rows are counted by block and digit; running
    sums of these counts tell where the rows of a block with a digit go, and there they keep their
    order.  So no task ever needs more than a block's rows, however many keys are equal.  Nulls count
    as the smallest value of their column.
    """
    checkpoint_root(df.sparkSession)
    rows = df.withColumns({"_block": F.spark_partition_id().cast("long"), "_place": F.monotonically_increasing_id()}).checkpoint()
    ends = rows.agg(F.count(F.lit(1)), *(end(k) for k in keys for end in (F.min, F.max))).first()
    n = ends[0]
    blocks = blocks or 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = max(1, math.ceil(n / blocks))

    digits = []
    for i, (key, falls) in enumerate(keys.items()):
        low, high = ends[2 * i + 1] or 0, ends[2 * i + 2] or 0
        value = F.coalesce(F.col(key), F.lit(low))
        value = F.lit(high) - value if falls else value - F.lit(low)
        shifts = range(0, (high - low).bit_length(), digit_bits)
        digits = [F.shiftright(value, s).bitwiseAND(F.lit(2**digit_bits - 1)) for s in shifts] + digits

    by_place = Window.partitionBy("_digit", "_block").orderBy("_place")
    earlier_blocks = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    smaller_digits = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    for digit in digits or [F.lit(0)]:
        rows = rows.withColumn("_digit", digit.cast("long"))
        counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
        # one row per digit
        smaller = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(
            "_digit", F.coalesce(F.sum("_n").over(smaller_digits), F.lit(0)).alias("_smaller")
        )
        first = F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0))
        starts = counts.select("_digit", "_block", first.alias("_first")).join(F.broadcast(smaller), "_digit")
        place = F.col("_smaller") + F.col("_first") + F.row_number().over(by_place) - 1
        rows = rows.join(starts, ["_digit", "_block"]).select(*df.columns, place.alias("_place"))
        rows = rows.withColumn("_block", F.floor(F.col("_place") / F.lit(block_rows))).checkpoint()
    return rows.select(*df.columns, F.col("_place").alias(name))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    buckets: int = 10_000,
    most_words: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
) -> DataFrame:
    """Score all documents by likeness to the texts of ``target`` and draw ``percent`` of the long enough ones.

    One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the
    drawn ones from 1 by falling score, then rising id, and is null for others.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, most_words), bucket_counts(target, buckets, most_words))
    score = (F.col("weight") + gumbel_noise(id_col, seed)).alias("score")
    scored = weigh_texts(docs, gains, most_words, id_col).select(id_col, "n_words", "n_features", "weight", score).checkpoint()
    columns = [id_col, "n_features", "weight", "score"]
    ordered = radix_order(scored.where(F.col("n_words") >= least_words).select(*columns), {"score": True, id_col: False})
    drawn = ordered.count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    short = scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ordered.select(*columns, rank.alias("rank")).unionByName(short)
