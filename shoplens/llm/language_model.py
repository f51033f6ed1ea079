"""Scoring texts with an n-gram language model smoothed by deleted interpolation.

The probability of a word mixes maximum-likelihood estimates of all orders; the weights depend on how
often the context was seen and are learned by expectation-maximisation on a part of the training texts
whose counts are deleted from the estimates.

All n-grams are counted, however rare they are, and no task holds them all.  Texts are taken in
chunks.  Each chunk sends its distinct n-grams, with their counts, to parts by hash; a part adds up
the counts of all chunks and answers each chunk with the totals of the n-grams it sent.  So an
n-gram costs one entry per chunk, also if it is very common.

Words have 64-bit hashes.  Longer n-grams have hashes just long enough for the corpus: whatever its
size, at most one n-gram in 65,000 shares its hash, and so its count, with another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import find_words, ngrams, text_slices

#: Hash of the token that ends a text and precedes its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Contexts are told apart by their counts in powers of two.
LEVELS = 40
#: Bytes of text in a chunk; a single longer text is a chunk of its own.
CHUNK_BYTES = 1 << 23
#: Characters of text for each part of the n-gram counts.
PART_CHARS = 16_000_000


@dataclass
class Model:
    """Totals of the training texts and the weights of each order by context."""

    order: int
    tokens: int
    held: int
    words: int
    weights: np.ndarray | None = None


def fold(ids: list[int | None], folds: int = 10) -> np.ndarray:
    """CRC-32 of each id as text, modulo ``folds``; null ids are in fold 0."""
    return np.array([0 if i is None else zlib.crc32(str(i).encode()) % folds for i in ids], np.int64)


def _tokens(column: pa.Array, order: int) -> SimpleNamespace:
    """Words of each text between ``order - 1`` markers and its end token; ``real`` marks words and end."""
    words = find_words(column)
    length = words.counts + order
    text = np.repeat(np.arange(len(length)), length)
    hashed = np.full(len(text), END)
    hashed[np.arange(len(words.hash)) + words.text * order + order - 1] = words.hash
    place = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length)
    return SimpleNamespace(text=text, hash=hashed, real=place >= order - 1)


_ASKED = "part long, chunk long, n long, items binary, counts binary, held binary, ids array<long>"
_COUNTED = "chunk long, ids array<long>, length binary, counts binary, evidence array<long>, totals array<long>"


def _pack(x: np.ndarray, ascending: bool = False) -> bytes:
    """Compress whole numbers byte by byte of their width; ascending ones as differences."""
    x = np.diff(x, prepend=x.dtype.type(0)) if ascending else np.ascontiguousarray(x)
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T)
    return len(x).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], size * width, "zstd"), np.uint8).reshape(width, size)
    x = np.ascontiguousarray(planes.T).view(kind).reshape(size)
    return np.cumsum(x, dtype=kind) if ascending else x


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.record_batch([pa.array(x, kinds[t]) for x, t in zip(zip(*rows), types)], list(names))


def hash_bits(characters: int) -> int:
    """Length of the hashes that tell longer n-grams of a corpus apart, at four characters a word or more."""
    return min(64, 16 + max(characters // 4, 1).bit_length())


def _ngrams(tokens: SimpleNamespace, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    first, items = ngrams(tokens, n)
    return first, items if n == 1 else items >> np.uint64(64 - bits)


def _chunks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple[int, pa.Array, SimpleNamespace, int]]:
    """The chunks of a partition, whose number is the third column: number, document ids, tokens and texts."""
    done = 0
    for batch in batches:
        for at, column in text_slices(batch.column(1), CHUNK_BYTES, 1 << 20):
            yield (batch.column(2)[0].as_py() << 32) + done, batch.column(0).slice(at, len(column)), _tokens(column, order), len(column)
            done += 1


def _ask(order: int, parts: int, bits: int):
    """Each chunk's distinct n-grams by part, with their counts in training and in its held-out part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, tokens, _ in _chunks(batches, order):
            own, rows = fold(ids.to_pylist()), []
            for n in range(1, order + 1):
                first, items = _ngrams(tokens, n, bits)
                group = own[tokens.text[first]]
                train = (group != 0) & (tokens.real[first] | (n > 1))
                items, place = np.unique(items, return_inverse=True)
                sums = [np.bincount(place[x], minlength=len(items)).astype(np.uint32) for x in (train, train & (group == 1))]
                borders = np.array([(i << (64 if n == 1 else bits)) // parts for i in range(1, parts)], np.uint64)
                split = zip(*(np.split(x, np.searchsorted(items, borders)) for x in (items, *sums)))
                rows += [(i, chunk, n, _pack(x, True), _pack(a), _pack(b), None) for i, (x, a, b) in enumerate(split)]
            yield _batch(rows, _ASKED)

    return run


def _keep(order: int):
    """The chunks themselves, as rows with ``n`` = 0: their words, the places of these and the texts' lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, tokens, texts in _chunks(batches, order):
            known, place, count = np.unique(tokens.hash, return_inverse=True, return_counts=True)
            # common words have low numbers; words about as common stay in order, so their differences are small
            frequent = np.argsort(-np.log2(count).astype(np.int64), kind="stable")
            rank = np.empty(len(known), np.uint32)
            rank[frequent] = np.arange(len(known))
            length = np.bincount(tokens.text, minlength=texts).astype(np.uint32)
            yield _batch([(None, chunk, 0, _pack(known[frequent], True), _pack(rank[place]), _pack(length), ids.to_pylist())], _ASKED)

    return run


def _answer(group: pa.Table) -> pa.Table:
    """Add up one part's n-grams and give each chunk the totals of those it sent; chunk -1 gets the part's own totals."""
    part = group["part"][0].as_py()
    n = group["n"].to_numpy()
    rows = []
    for order in np.unique(n).tolist():
        own = group.filter(pa.array(n == order))
        items, counts, held = (
            [_unpack(x, k, c == "items") for x in own[c].to_pylist()] for c, k in (("items", np.uint64), ("counts", np.uint32), ("held", np.uint32))
        )
        known, place = np.unique(np.concatenate(items), return_inverse=True)
        sums = [np.bincount(place, weights=np.concatenate(x), minlength=len(known)).astype(np.int64) for x in (counts, held)]
        cuts = np.cumsum([len(x) for x in items])[:-1]
        # only texts of the held-out part need its counts
        answers = sums[0][place], np.where(np.concatenate(held) > 0, sums[1][place], 0)
        split = zip(own["chunk"].to_pylist(), *(np.split(x, cuts) for x in answers))
        rows += [(part, chunk, order, None, _pack(a), _pack(b), None) for chunk, a, b in split]
        if order == 1:
            rows.append((part, -1, 0, None, None, None, [int(sums[0].sum()), int(sums[1].sum()), int((sums[0] > 0).sum())]))
    return pa.Table.from_batches([_batch(rows, _ASKED)])


def _gather(order: int, bits: int):
    """Put the answers for a chunk back to its tokens: for each order the counts of the n-grams that end there."""

    def run(group: pa.Table) -> pa.Table:
        chunk, n = group["chunk"][0].as_py(), group["n"].to_numpy()
        if chunk < 0:
            totals = np.sum(group["ids"].to_pylist(), axis=0).tolist()
            return pa.Table.from_batches([_batch([(chunk, None, None, None, None, totals)], _COUNTED)])
        own = group.filter(pa.array(n == 0))
        if own.num_rows != 1:
            raise ValueError("the texts were not in the same partitions when they were read again; checkpoint them first")
        known, place, length = (_unpack(own[c][0].as_py(), k, c == "items") for c, k in (("items", np.uint64), ("counts", np.uint32), ("held", np.uint32)))
        tokens = SimpleNamespace(text=np.repeat(np.arange(len(length)), length), hash=known[place])
        found = np.zeros((2, order, len(place)), np.int64)
        for k in range(1, order + 1):
            answers = group.filter(pa.array(n == k)).sort_by("part")
            first, items = _ngrams(tokens, k, bits)
            items, place = np.unique(items, return_inverse=True)
            for i, c in enumerate(("counts", "held")):
                totals = np.concatenate([_unpack(x, np.int64) for x in answers[c].to_pylist()])
                if len(totals) != len(items):
                    raise ValueError("the texts were not in the same partitions when they were read again; checkpoint them first")
                found[i, k - 1, first + k - 1] = totals[place]
        ids = own["ids"][0].as_py()
        row = (chunk, ids, _pack(length), _pack(found[0].ravel()), _evidence(found[0] - found[1], length, fold(ids) == 1), None)
        return pa.Table.from_batches([_batch([row], _COUNTED)])

    return run


def count_ngrams(texts: DataFrame, order: int) -> tuple[Model, DataFrame]:
    """Totals of the texts outside fold 0, and all texts in chunks with the training counts of their n-grams."""
    characters = int(texts.select(F.sum(F.length("text"))).first()[0] or 0)
    parts, bits = max(8, characters // PART_CHARS), hash_bits(characters)
    texts = texts.withColumn("partition", F.spark_partition_id())
    answers = texts.mapInArrow(_ask(order, parts, bits), _ASKED).groupBy("part").applyInArrow(_answer, _ASKED)
    both = answers.union(texts.mapInArrow(_keep(order), _ASKED))
    counted = both.groupBy("chunk").applyInArrow(_gather(order, bits), _COUNTED).checkpoint()
    totals = counted.where("chunk < 0").select("totals").first()
    return Model(order, *(totals[0] if totals else (0, 0, 0))), counted.where("chunk >= 0").drop("totals")


def _compare(counts: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word and end of a chunk: its count, its context's level, estimates by order, and its text.

    The estimates are those of the orders from 2 on, over the word's count plus 0.1.
    """
    order, length = len(counts), length.astype(np.int64)
    text = np.repeat(np.arange(len(length)), length)
    at = np.flatnonzero(np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length) >= order - 1)
    single = counts[0][at]
    level, ratios = np.zeros(len(at), np.int64), []
    for n in range(2, order + 1):
        context = counts[n - 2][at - 1]
        ratios.append(np.where(single > 0, counts[n - 1][at] / np.maximum(context, 1) / (single + 0.1), 0))
        depth = np.log2(np.maximum(context, 1)).astype(np.int64) + 1
        level = np.where(context > 0, (n - 2) * LEVELS + np.minimum(depth, LEVELS), level)
    return single, level, np.stack(ratios, axis=1), text[at]


def _evidence(counts: np.ndarray, length: np.ndarray, held: np.ndarray) -> list[int]:
    """Tokens of the texts marked ``held`` by context level and by their estimates in steps of half a power of two.

    ``counts`` are without those texts.  Each number holds such a cell and, in its low 32 bits, the tokens in it.
    """
    _, cell, ratios, text = _compare(counts, length)
    steps = np.where(ratios > 0, np.clip(np.round(2 * np.log2(np.maximum(ratios, 1e-30))), -250, 4) + 251, 0).astype(np.int64)
    for column_steps in steps.T:
        cell = cell * 256 + column_steps
    cell, count = np.unique(cell[held[text]], return_counts=True)
    return ((cell << 32) | count).tolist()


def learn_weights(cells: np.ndarray, counts: np.ndarray, order: int, scale: float, steps: int = 50) -> np.ndarray:
    """Expectation-maximisation of the weights of each context level from such held-out counts.

    ``scale`` over a word's count plus 0.1 is one over its probability without context.
    """
    weights = np.full((LEVELS * (order - 1) + 1, order), 1 / order)
    ratios = [np.ones(len(cells))]
    for _ in range(order - 1):
        ratios.insert(1, np.where(cells % 256 > 0, scale * 2.0 ** ((cells % 256 - 251) / 2), 0))
        cells = cells // 256
    ratios = np.stack(ratios, axis=1)
    for _ in range(steps):
        part = weights[cells] * ratios
        part *= (counts / part.sum(axis=1))[:, None]
        total = np.stack([np.bincount(cells, weights=p, minlength=len(weights)) for p in part.T], axis=1)
        total[:, 0] += 1
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = model.tokens + 0.1 * (model.words + 1)
        for batch in batches:
            for ids, length, counts in zip(*(batch.column(c) for c in ("ids", "length", "counts"))):
                counts = _unpack(counts.as_py(), np.int64).reshape(model.order, -1)
                count, level, ratios, text = _compare(counts, _unpack(length.as_py(), np.uint32))
                weights = model.weights[level]
                base = np.log10((count + 0.1) / total)
                score = base + np.log10(weights[:, 0] + total * (weights[:, 1:] * ratios).sum(axis=1))
                texts = len(ids)
                known = np.bincount(text[count > 0], minlength=texts)
                sums = [np.bincount(text, minlength=texts), known, *(np.bincount(text, weights=x, minlength=texts) for x in (base, score))]
                yield pa.record_batch([ids.values, *map(pa.array, sums)], [c.split()[0] for c in _SCORES.split(", ")])

    return run


def score_texts(texts: DataFrame, order: int = 3) -> DataFrame:
    """Train on nine tenths of ``texts`` (``doc_id``, ``text``) and score all of them.

    Ids whose CRC-32 as text is divisible by ten are held out of training.  Tokens are words without
    regard to the case of A-Z, and one end per text; a null text is its end alone.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and ``score`` (by the model).
    Rows with a null id are held out too.  ``texts`` is read several times and must come in the same
    partitions each time, as tables in files do.
    """
    texts = texts.select(F.col("doc_id").cast("long"), "text")
    model, counted = count_ngrams(texts, order)
    cells = counted.select(F.explode("evidence").alias("e")).groupBy(F.expr("e >> 32").alias("cell")).agg(F.sum(F.expr("e & 4294967295L")).alias("count")).toArrow()
    scale = model.tokens - model.held + 0.1 * (model.words + 1)
    model.weights = learn_weights(*(cells[c].to_numpy() for c in ("cell", "count")), order, scale)
    return counted.mapInArrow(_score(model), _SCORES).select(
        "doc_id",
        (F.col("doc_id").isNull() | (F.crc32(F.col("doc_id").cast("string")) % 10 == 0)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
