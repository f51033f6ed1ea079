"""Short codes for vectors: each quarter of a vector becomes the number of its nearest codebook entry.

Vectors are first scaled to integers, so codebooks, codes and distances are exact and do not depend
on how rows are spread over tasks.  Distances come from matrix products of 64-bit floats, which are
exact below 2^53: larger integers are cut into limbs small enough for that, and the products of the
limbs are put together in 64-bit integers.

Rows whose vector is null, empty, or holds null or non-finite components are left out.  All other
vectors must be equally long, and their integers so small that a squared distance fits into 64 bits
(components up to some hundred thousand in vectors of usual length); otherwise an error says so.
Rows with equal ids, or none, are coded like others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.workspace import checkpoint_root

#: Vectors compared with a codebook at once.
BLOCK_ROWS = 8192


def usable(vector: str):
    """Condition: the vector has components, all of them finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def to_integers(column: pa.Array, scale: int, parts: int) -> np.ndarray:
    """``floor(scale * x)`` of all components: an array of rows, parts and places within a part."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if sizes.min() != sizes.max() or sizes[0] % parts:
        raise ValueError(f"vectors must be equally long, a multiple of {parts}; found {sizes.min()} to {sizes.max()}")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(values * scale)
    width = int(sizes[0]) // parts
    limit = math.isqrt(2**61 // int(sizes[0]))
    if np.abs(scaled).max() > limit:
        raise ValueError(f"components scaled by {scale} must be within {limit} for exact distances")
    return scaled.astype(np.int64).reshape(len(column), parts, width)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as 64-bit floats: the sum of ``limb[i] * 2 ** (bits * i)``, each limb below ``2 ** bits``."""
    out = []
    while not np.isin(values >> bits, (0, -1)).all():
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact while the results fit into 64 bits."""
    # a row's products add up to less than width * 2 ** (2 * bits) <= 2 ** 53
    bits = (53 - math.ceil(math.log2(a.shape[1]))) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each row, the first of equal ones, and the squared distance."""
    index, distance = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    norms = (entries**2).sum(axis=1)
    for begin in range(0, len(rows), BLOCK_ROWS):
        block = slice(begin, begin + BLOCK_ROWS)
        gaps = norms - 2 * dot_products(rows[block], entries)
        index[block] = best = gaps.argmin(axis=1)
        distance[block] = gaps[np.arange(len(best)), best] + (rows[block] ** 2).sum(axis=1)
    return index, distance


def _sums(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in use, how many rows each is nearest to, and the sums of those rows."""
    index, _ = nearest(rows, entries)
    order = np.argsort(index, kind="stable")
    used, start, count = np.unique(index[order], return_index=True, return_counts=True)
    return used, count, np.add.reduceat(rows[order], start, axis=0)


def fit_codebooks(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> np.ndarray | None:
    """Codebooks learned from all vectors: an integer array of parts, entries and places; None without vectors.

    The first entries are the vectors with the smallest ids (of equal ids, the smaller vector first;
    vectors without an id come last).
    In each round every vector part counts towards its nearest entry, and each entry in use moves to
    the floor of their mean.  Tasks send only sums per entry, so nothing here grows with the table
    but the passes over it.
    """
    vectors = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return None
    books = to_integers(first.column(0).combine_chunks(), scale, parts).transpose(1, 0, 2).copy()

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
            for batch in batches:
                if batch.num_rows:
                    rows = to_integers(batch.column(0), scale, parts)
                    for part in range(parts):
                        used, count, total = _sums(rows[:, part], books[part])
                        counts[part, used] += count
                        sums[part, used] += total
            part, entry = np.nonzero(counts)
            for place in range(books.shape[2]):
                columns = [part, entry, np.full(len(part), place), counts[part, entry], sums[part, entry, place]]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "n", "total"])

        sums = vectors.select("vector").mapInArrow(add_up, "part long, entry long, place long, n long, total long")
        # one row per component of a codebook
        moved = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
        part, entry, place, n, total = (moved.column(i).to_numpy() for i in range(5))
        books = books.copy()
        books[part, entry, place] = total // n
    return books


def encode_vectors(
    vectors: DataFrame, books: np.ndarray | None, vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """The usable rows of ``vectors`` with ``codes``, an entry number per part, and ``error``.

    ``error`` is the squared distance, in scaled integers, between a vector and the entries that stand
    for it.  Columns of these names are replaced.
    """
    rows = vectors.where(usable(vector_col)).drop("codes", "error")
    schema = T.StructType([*rows.schema, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = [], np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                values = to_integers(batch.column(vector_col), scale, len(books))
                for part, book in enumerate(books):
                    index, distance = nearest(values[:, part], book)
                    codes.append(index)
                    error += distance
            flat = pa.array(np.stack(codes, axis=1).ravel() if codes else [], pa.int32())
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(codes), pa.int32())
            columns = [*batch.columns, pa.ListArray.from_arrays(offsets, flat), pa.array(error)]
            yield pa.record_batch(columns, [*batch.schema.names, "codes", "error"])

    return rows.mapInArrow(encode, schema)


def with_group_error(coded: DataFrame, group: str, name: str) -> DataFrame:
    """``coded`` with ``name``, the sum of ``error`` over rows equal in ``group`` (nulls are equal).

    Rows are stored in the checkpoint folder first, so they are encoded once.
    """
    checkpoint_root(coded.sparkSession)
    coded = coded.checkpoint()
    sums = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(name))
    return coded.join(sums, coded[group].eqNullSafe(sums["_group"]), "left").drop("_group")
