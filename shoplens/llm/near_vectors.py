"""Near-duplicate embeddings by exact cosine: a pigeonhole join over subspaces.

Two unit vectors with cosine c are at the squared distance 2 - 2c.  All vectors are rotated the same
way and cut into low-dimensional blocks.  If a pair is close, then in at least one block its squared
distance is within that block's proportional share of the budget.  So a range join per block, over
cells as wide as the block's range, finds every close pair; each candidate is verified by the cosine
of the whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graph import connected_components

#: Rows of a cell that are compared with each other in one group; larger cells are split into such parts.
PART_ROWS = 4096


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads distances evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _unit(rows: list[bytes], kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _blocks(size: int, blocks: int) -> list[slice]:
    cuts = [size * i // blocks for i in range(min(blocks, size) + 1)] if size >= blocks else list(range(size + 1))
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _pack(kind: str):
    """Vectors as bytes; those that cannot link with any other become null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vector, label in zip(batch.column(1), batch.column(2)):
                value = vector.values
                good = value is not None and len(value) and not value.null_count and label.is_valid
                value = value.to_numpy() if good else None
                rows.append((value + 0).astype(kind).tobytes() if good and np.isfinite(value).all() and value.any() else None)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(rows, pa.binary())], ["id", "label", "vector"])

    return run


def _cells(kind: str, blocks: int, budget: float):
    """Each vector's cell in each block, on the block's first coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.array([len(x.as_buffer()) for x in batch.column("vector")])
            for size in np.unique(length):
                part = batch.filter(pa.array(length == size))
                x = _unit(part.column("vector").to_pylist(), kind)
                x = x @ rotation(x.shape[1])
                for i, cut in enumerate(_blocks(x.shape[1], blocks)):
                    width = np.sqrt(budget * (cut.stop - cut.start) / x.shape[1]) + 1e-9
                    cell = np.floor(x[:, cut.start] / width).astype(np.int64)
                    columns = [*part.columns, np.full(len(x), size), np.full(len(x), i), cell]
                    yield pa.record_batch([pa.array(c) for c in columns], [*part.schema.names, "size", "block", "home"])

    return run


def _close(kind: str, blocks: int, budget: float, least: float):
    """Verified pairs of one group: its own cell's vectors with each other and with the cell below."""

    def run(group: pa.Table) -> pa.Table:
        ids, cell = group["id"].to_numpy(), group["cell"][0].as_py()
        here = group["home"].to_numpy() == cell
        part, first, second = group["part"].to_numpy(), group["first"][0].as_py(), group["second"][0].as_py()
        unit = _unit(group["vector"].to_pylist(), kind)
        cut = _blocks(unit.shape[1], blocks)[group["block"][0].as_py()]
        x = (unit @ rotation(unit.shape[1]))[:, cut]
        norm, limit = (x * x).sum(axis=1), budget * x.shape[1] / unit.shape[1] + 1e-9
        found = []
        right = np.flatnonzero(part == second)
        left = np.flatnonzero(part == first)
        for begin in range(0, len(left), 512):
            rows = left[begin : begin + 512]
            near = norm[rows, None] + norm[right] - 2 * (x[rows] @ x[right].T) <= limit
            near &= here[rows, None] | here[right]
            a, b = np.nonzero(near)
            a, b = rows[a], right[b]
            a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
            same = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
            found.append(np.stack([np.minimum(ids[a], ids[b])[same], np.maximum(ids[a], ids[b])[same]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return run


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", least: float = 0.93, blocks: int = 8) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more, and group them.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether that is its own id).
    Vectors link only with others of their length.  A null label, and a vector that is null, empty
    or zero or has a null or non-finite component, links with nothing.  A row with a null id is
    kept and links with nothing.  Ids must be whole numbers and unique.
    """
    double = dict(vectors.dtypes)[vector_column] == "array<double>"
    kind, item = ("<f8", "double") if double else ("<f4", "float")
    budget = 2 - 2 * least
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(f"array<{item}>").alias("vector"), F.col(label_column).cast("string").alias("label"))
    rows = rows.mapInArrow(_pack(kind), "id long, label string, vector binary").withColumn("vector", F.expr("if(id is null, null, vector)"))
    rows = rows.withColumn("copy_of", F.xxhash64("label", "vector")).checkpoint()
    usable = rows.where("vector is not null")
    classes = usable.groupBy("copy_of", "label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()

    cells = classes.select("id", "label", "vector").mapInArrow(_cells(kind, blocks, budget), "id long, label string, vector binary, size long, block long, home long")
    cells = cells.withColumn("cell", F.explode(F.array("home", F.col("home") + 1)))
    key = ["label", "size", "block", "cell"]
    parts = cells.groupBy(key).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    cells = cells.join(parts, key).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
    pairs = cells.groupBy(*key, "first", "second").applyInArrow(_close(kind, blocks, budget, least), "a long, b long").distinct().checkpoint()

    copies = classes.select("id", "copies")
    ends = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    linked = ends.join(copies.toDF("other", "copies"), "other").groupBy("id").agg(F.sum("copies").alias("linked"))
    groups = connected_components(pairs, "a", "b").toDF("id", "component_id")
    classes = classes.join(linked, "id", "left").join(groups, "id", "left").select(
        "copy_of", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    usable = usable.select("id", "copy_of").join(classes, "copy_of").select("id", "n_links", "component_id")
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return usable.union(alone).withColumn("kept", F.expr("id <=> component_id"))
