"""Groups of near-copies among texts: an exact Jaccard join of word-shingle sets.

The join treats sets by size.  A small set is looked up by all its subsets of the fixed sizes that
a partner must share; a large set scans inverted lists, of which only those of its rarest
shingles are needed.  The boundary is the size up to which enumerating subsets costs less than
scanning the lists, given how long the corpus's lists are.

Texts with equal sets are one set in the join.  Sets that share a key are first compared with one
member of each key's list, which joins dense groups of copies; after that only sets of different
groups are compared, if their sizes and 512-bit parity sketches allow a link.  So a group of copies
costs about its size, not its square, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graph import connected_components
from shoplens.llm.rarity import BUCKETS, bucket_of, load_rows, rank_classes, total_loads
from shoplens.llm.words import distinct, find_words, first_time, mix, shingles, text_slices

SKETCH = [f"s{i}" for i in range(8)]
#: A list of ids is sent to every task only up to this many rows (about 60 MB).
BROADCAST_ROWS = 2_000_000
#: Sets with more shingles have a longer sketch besides, as 512 bits tell large sets apart badly.
LONG_SET = 256


def _least(part: int | np.ndarray, percent: int) -> int | np.ndarray:
    """ceil(part * percent / 100) in whole numbers."""
    return -(-part * percent // 100)


class ShingleSets:
    """Distinct shingles of a slice of texts, and what identifies each text's set."""

    def __init__(self, column: pa.Array, n: int):
        self._fill(*distinct(*shingles(find_words(column), n)), len(column))
        self.row = np.arange(len(column))

    def _fill(self, text: np.ndarray, value: np.ndarray, count: int) -> None:
        self.text, self.value = text, value
        self.size = np.bincount(text, minlength=count)
        self.first = np.concatenate([[0], np.cumsum(self.size)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.value + np.uint64(1)))])
        self.id = mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.size.astype(np.uint64)).view(np.int64)

    def sketches(self, longs: int = 8) -> np.ndarray:
        """Per text 64 bits for each long: the parity of the number of shingles that fall on each bit."""
        bits = 64 * longs
        bit = (mix(self.value) >> np.uint64(48)).astype(np.int64) % bits
        odd = np.bincount(self.text * bits + bit, minlength=len(self.size) * bits) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, longs)

    def parities(self) -> list[bytes | None]:
        """For each text with over ``LONG_SET`` shingles a sketch as above of two to four bits a shingle, a power of two in all."""
        out: list[bytes | None] = [None] * len(self.size)
        for i in np.flatnonzero(self.size > LONG_SET):
            bits = 2 << int(self.size[i] - 1).bit_length()
            bit = (mix(self.value[self.first[i] : self.first[i + 1]]) >> np.uint64(24)) & np.uint64(bits - 1)
            out[i] = np.packbits((np.bincount(bit.astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()
        return out

    def payload(self) -> list[bytes]:
        """Each text's distinct shingles."""
        return [self.value[a:b].tobytes() for a, b in zip(self.first, self.first[1:])]


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in columns.values()], list(columns))


def _profile(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(BUCKETS, np.int64)
        names = ["id", "size", "set_id", *SKETCH, "part", "counts", "parity"]
        kinds = [*[pa.int64()] * (len(names) - 2), pa.binary(), pa.binary()]

        def rows(columns: list, count: int) -> pa.RecordBatch:
            return pa.record_batch([pa.nulls(count, k) if c is None else pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                sets = ShingleSets(column, n)
                loads += np.bincount(bucket_of(sets.value), minlength=BUCKETS)
                ids = batch.column(0).slice(at, len(column))
                yield rows([ids, sets.size, sets.id, *sets.sketches().T, None, None, sets.parities()], len(column))
        parts, counts = load_rows(loads)
        yield rows([*[None] * 11, parts, counts, None], len(parts))

    return run


def subset_sizes(size: int, percent: int) -> list[int]:
    """Sizes of the subsets by which a small set meets each partner at least as large as itself."""
    return sorted({_least(larger, percent) for larger in range(size, size * 100 // percent + 1)})


def choose_boundary(loads: np.ndarray, percent: int) -> int:
    """Largest set size whose subsets cost no more than scanning the lists of its rarest shingles.

    The variance of the loads over their mean estimates how many sets hold a random shingle.
    """
    length = loads.var() / max(loads.mean(), 1e-9)
    size = 1
    while sum(comb(size + 1, c) for c in subset_sizes(size + 1, percent)) <= (size + 2 - _least(size + 1, percent)) * max(length, 1):
        size += 1
    return size


def _keys(n: int, percent: int, boundary: int, classes):
    """Rows (key, set_id) by which sets meet; each task gives a set once, however many copies it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = classes.value, np.empty(0, np.int64)
        for batch in batches:
            for _, column in text_slices(batch.column(1)):
                sets = ShingleSets(column, n)
                new, seen = first_time(sets.id, seen)
                keys, owners = [], []
                # rarest first: class of the bucket, then the hash
                order = (sets.text.astype(np.uint64) << np.uint64(54)) | (rank[bucket_of(sets.value)] << np.uint64(44)) | (mix(sets.value) >> np.uint64(20))
                order.sort()
                place = np.arange(len(order)) - sets.first[sets.text]
                size = sets.size[sets.text]
                scans = new[sets.text] & (size >= _least(boundary + 1, percent)) & (place <= size - _least(size, percent))
                keys.append(mix(order[scans] & np.uint64((1 << 54) - 1)))
                owners.append(sets.id[sets.text[scans]])
                for size in range(1, boundary + 1):
                    small = np.flatnonzero(new & (sets.size == size))
                    if len(small):
                        values = mix(sets.value[sets.first[small][:, None] + np.arange(size)])
                        for c in subset_sizes(size, percent):
                            picked = np.array(list(combinations(range(size), c)))
                            key = mix(values[:, picked].sum(axis=2, dtype=np.uint64) + np.uint64(c))
                            keys.append(key.ravel())
                            owners.append(np.repeat(sets.id[small], len(picked)))
                yield _batch({"key": np.concatenate(keys).view(np.int64), "set_id": np.concatenate(owners)})

    return run


def _payloads(make):
    """The sets of each text, each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                sets = make(column)
                order = np.lexsort((sets.row, sets.id))
                row, own = sets.row[order], sets.id[order]
                new = np.ones(len(order), bool)
                new[1:] = (row[1:] != row[:-1]) | (own[1:] != own[:-1])
                ids = batch.column(0).take(pa.array(sets.row + at))
                rows = _batch({"id": ids, "set_id": sets.id, "shingles": pa.array(sets.payload(), pa.binary())})
                yield rows.take(pa.array(order[new]))

    return run


def similar_pairs(pairs: DataFrame, texts: DataFrame, sets: DataFrame, make, percent: int) -> DataFrame:
    """Of the pairs (a, b) of set ids those with a Jaccard similarity of ``percent`` / 100 or more.

    ``sets`` says which text (``id``) has a set, and ``make`` builds the :class:`ShingleSets` of a column
    of texts.  Only the texts of these pairs are read again, and each set is sent from one text only.
    If ``sets`` has a ``parity`` sketch of the large sets, most pairs of them are ruled out by it before.
    """
    pairs = pairs.distinct().checkpoint()
    if "parity" in sets.columns:
        large = sets.where("parity is not null").select("set_id", "size", "parity")
        sketched = sent(pairs).join(large.toDF("a", "size_a", "parity_a"), "a", "left").join(large.toDF("b", "size_b", "parity_b"), "b", "left")
        columns = ["a", "b", "size_a", "size_b", "parity_a", "parity_b"]
        pairs = sketched.select(columns).mapInArrow(_rule_out(percent), "a long, b long").checkpoint()
    ends = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id").join(sets.select("set_id", "id"), "set_id").checkpoint()
    found = texts.join(sent(ends.select("id").distinct()), "id", "left_semi").mapInArrow(_payloads(make), "id long, set_id long, shingles binary")
    found = found.join(sent(ends), ["id", "set_id"], "left_semi").drop("id")
    with_a = found.toDF("a", "shingles_a").join(sent(pairs), "a")
    with_b = found.toDF("b", "shingles_b").join(sent(pairs.select("b").distinct().checkpoint()), "b", "left_semi")
    both = with_a.join(with_b, "b").select("a", "b", "shingles_a", "shingles_b")
    return both.mapInArrow(verify_pairs(percent), "a long, b long").distinct().checkpoint()


def _rule_out(percent: int):
    """Drop pairs of large sets whose sketches differ in more bits than similar sets can."""

    def may_be_similar(row: tuple) -> bool:
        *sizes, a, b = row
        if a is None or b is None:
            return True
        a, b = sorted((np.frombuffer(x, np.uint8) for x in (a, b)), key=len)
        while len(b) > len(a):  # a half is the sketch of the other half's length
            b = b[: len(b) // 2] ^ b[len(b) // 2 :]
        return int(np.bitwise_count(a ^ b).sum()) * (100 + percent) <= (100 - percent) * sum(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(2, 6)))
            yield batch.select([0, 1]).filter(pa.array([may_be_similar(row) for row in rows], pa.bool_()))

    return run


def verify_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def may_link(percent: int, sketch: list[str] = SKETCH) -> Column:
    """Whether sizes and sketches of a pair (columns of ``a`` and ``b``) allow the similarity."""
    size = [F.col("a.size"), F.col("b.size")]
    bits = [F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in sketch]
    differ = sum(bits[1:], bits[0])
    return (100 * F.least(*size) >= percent * F.greatest(*size)) & (differ * (100 + percent) <= (100 - percent) * (size[0] + size[1]))


def link_sets(lists: DataFrame, sets: DataFrame, texts: DataFrame, make, percent: int, sketch: list[str] = SKETCH) -> DataFrame:
    """Links (a, b) that connect all similar sets which share a key.

    ``lists`` has ``key``, ``set_id`` and the list's ``hub``; ``sets`` has ``set_id``, ``id``, ``size`` and the
    sketch.  First each set is compared with the hubs of its lists, then one member of each group with
    one of another, and at last all members of groups that are still apart.
    """
    stored, sets = sets, sets.select("set_id", "id", "size", *sketch)
    ends = [F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")]
    hubs = lists.where("set_id != hub").select("set_id", "hub").distinct().join(sets, "set_id").alias("a")
    pairs = hubs.join(sets.alias("b"), (F.col("a.hub") == F.col("b.set_id")) & may_link(percent, sketch)).select(ends)
    links = similar_pairs(pairs, texts, stored, make, percent)
    for last in (False, True):
        groups = connected_components(links, "a", "b").toDF("set_id", "group")
        member = lists.select("key", "set_id").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")).checkpoint()
        split = member.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key", "low")
        member = member.join(split, "key")
        if not last:
            member = member.groupBy("key", "group", "low").agg(F.min_by("set_id", F.xxhash64("key", "set_id")).alias("set_id"))
        member = member.join(sets, "set_id").checkpoint()
        a, b = member.alias("a"), member.alias("b")
        apart = (F.col("a.set_id") < F.col("b.set_id")) if last else (F.col("b.group") == F.col("b.low"))
        apart &= (F.col("a.key") == F.col("b.key")) & (F.col("a.group") != F.col("b.group"))
        links = links.union(similar_pairs(a.join(b, apart & may_link(percent, sketch)).select(ends), texts, stored, make, percent))
    return links


def near_copies(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Words are compared without regard to the case of A-Z.  A text of fewer words than
    a shingle is one shingle; null texts and texts without words have no shingles and link with
    nothing.  A row with a null id gets a null ``component_id``.  Ids must be whole numbers.
    """
    texts = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spark = texts.sparkSession
    columns = ", ".join(f"{c} long" for c in ["id", "size", "set_id", *SKETCH, "part"])
    profile = texts.mapInArrow(_profile(words), f"{columns}, counts binary, parity binary").checkpoint()
    loads = total_loads(profile.where("part is not null").select("part", "counts"))
    rows = profile.where("part is null").select("id", "size", "set_id", *SKETCH, "parity")
    sets = rows.where("size > 0 and id is not null").groupBy("set_id").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ["size", *SKETCH, "parity"])).checkpoint()

    classes = spark.sparkContext.broadcast(rank_classes(loads))
    keys = texts.mapInArrow(_keys(words, percent, choose_boundary(loads, percent), classes), "key long, set_id long")
    shared = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub != last").select("key", "hub").checkpoint()
    lists = keys.join(sent(shared), "key").distinct().checkpoint()

    links = link_sets(lists, sets, texts, lambda column: ShingleSets(column, words), percent)
    groups = connected_components(links, "a", "b").toDF("set_id", "group")
    named = sets.select("set_id", "id").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    named = named.select("set_id", "group").join(named.groupBy("group").agg(F.min("id").alias("component_id")), "group").select("set_id", "component_id")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(named, "set_id", "left").select("id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def sent(ids: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small; otherwise Spark shuffles it."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
