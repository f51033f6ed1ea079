"""How common hashed items are over a whole corpus, in a table of fixed size.

Items share ``BUCKETS`` counters.  A bucket's load orders its items from rare to common: an item
found in very many texts lifts its bucket above the others at any corpus size, and any order that
depends on the item alone keeps a prefix filter exact.  The table has the same 2 MB for every
corpus, so it can be sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1 << 18
_PART = 1 << 13


def bucket_of(items: np.ndarray) -> np.ndarray:
    """Counter of each 54-bit item."""
    return (items >> np.uint64(36)).astype(np.int64)


def load_rows(loads: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """One task's counters as (part, counts) rows."""
    return np.arange(BUCKETS // _PART), [x.tobytes() for x in loads.reshape(-1, _PART)]


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
    if total:
        yield pa.record_batch([pa.array(total, pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def total_loads(rows: DataFrame) -> np.ndarray:
    """Sum the (part long, counts binary) rows of all tasks."""
    out = np.zeros((BUCKETS // _PART, _PART), np.int64)
    for part, counts in rows.repartition("part").mapInArrow(_add, "part long, counts binary").collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def rank_classes(loads: np.ndarray) -> np.ndarray:
    """Loads as classes below 1024 that differ by about 3 %: rare items have low classes."""
    return np.minimum(np.log2(loads + 1) * 24, 1023).astype(np.uint64)
