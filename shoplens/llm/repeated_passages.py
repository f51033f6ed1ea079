"""Passages that texts share, whole or with small edits, found by runs of words and by sentences.

A passage that is copied into another text rarely begins and ends where a line or a sentence does.
Two kinds of units tell which words of a text recur in other texts:

- runs of a few words that stand in another text exactly.  Of all runs only some are compared at
  first, chosen by their hash so that two texts choose the same ones; around those that recur every
  run is compared, which extends a match word by word in each text;
- sentences with a near-copy elsewhere.  They are banded by the MinHash of their word shingles, with
  as many bands as the wanted recall needs, verified by exact Jaccard similarity and grouped into
  connected components.

Units that touch, or that only a few edited words part, are one passage.  Passages that are long
enough are reported; all but the earliest copy can be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graph import connected_components
from shoplens.llm.near_copies import ShingleSets, link_sets, sent
from shoplens.llm.words import distinct, find_words, mix, ngrams, raw_bytes, shingles, text_slices

_STOP = np.isin(np.arange(256), list(b".!?"))
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def tune_bands(similarity: float, recall: float) -> int:
    """Bands of one hash that find a pair of the given similarity with the given probability."""
    return ceil(log(1 - recall) / log(1 - similarity))


class SentenceSets(ShingleSets):
    """Shingle sets of the sentences of at least ``least`` words.

    ``word`` is the number of a sentence's first word in its text, ``after`` that of the first word after
    the sentence before it; only shorter sentences stand between the two.
    """

    def __init__(self, column: pa.Array, n: int, least: int):
        data, offsets = raw_bytes(column)
        ends = np.flatnonzero(_STOP[data[:-1]] & _BLANK[data[1:]]) + 1 if len(data) else np.empty(0, np.int64)
        bounds = np.unique(np.concatenate([offsets, ends, np.flatnonzero(data == ord("\n")) + 1]))
        words = find_words(column, breaks=bounds)
        counts = words.counts
        long = np.flatnonzero(counts >= least)
        number = np.full(len(counts), -1)
        number[long] = np.arange(len(long))
        begin = np.cumsum(counts) - counts
        text_begin = np.searchsorted(words.start, offsets)
        use = number[words.text] >= 0
        words.text, words.hash, words.offsets = number[words.text[use]], words.hash[use], np.zeros(len(long) + 1, np.int64)
        self._fill(*distinct(*shingles(words, n), bits=44), len(long))
        self.row = np.searchsorted(offsets, bounds[long], "right") - 1
        self.words = counts[long]
        self.word = begin[long] - text_begin[self.row]
        self.after = self.word.copy()
        follows = np.flatnonzero(self.row[1:] == self.row[:-1]) + 1
        self.after[follows] = (self.word + self.words)[follows - 1]
        self.start, self.end = (bounds[long + i] - offsets[self.row] for i in (0, 1))


_UNIT = ["word", "words", "after", "start", "end"]
_PLACES = ["id", *_UNIT, "set_id", "size", "bits"]


def _places(n: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                s = SentenceSets(column, n, least)
                columns = [batch.column(0).take(pa.array(s.row + at)), *map(pa.array, (s.word, s.words, s.after, s.start, s.end, s.id, s.size, s.sketches(1)[:, 0]))]
                yield pa.record_batch(columns, _PLACES)

    return run


def _bands(n: int, least: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, column in text_slices(batch.column(1)):
                s = SentenceSets(column, n, least)
                if not len(s.id):
                    continue
                new = np.unique(s.id, return_index=True)[1]
                keys = [mix(np.minimum.reduceat(mix(s.value + np.uint64(i << 50)), s.first[:-1])[new] + np.uint64(i)) for i in range(bands)]
                yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.tile(s.id[new], bands))], ["key", "set_id"])

    return run


def _anchors(n: int, span: int):
    """Of every ``span`` successive runs of ``n`` words the one with the smallest hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                words = find_words(column)
                first, value = ngrams(words, n)
                if len(first) < span:
                    continue
                text = words.text[first]
                least = np.arange(len(first) - span + 1) + np.lib.stride_tricks.sliding_window_view(value, span).argmin(axis=1)
                least = np.unique(least[text[: len(least)] == text[span - 1 :]])
                place = first[least] - np.searchsorted(words.text, text[least])
                yield pa.record_batch([pa.array(value[least].view(np.int64)), batch.column(0).take(pa.array(text[least] + at)), pa.array(place)], ["key", "id", "word"])

    return run


def _runs(n: int, reach: int):
    """All runs of ``n`` words that begin within ``reach`` words of one of the text's anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                words = find_words(column)
                begin = np.searchsorted(words.text, np.arange(len(column) + 1))
                lists = batch.column(2).slice(at, len(column))
                row = np.repeat(np.arange(len(column)), np.diff(lists.offsets.to_numpy()))
                anchor = lists.flatten().to_numpy() + begin[row]
                inside = anchor < begin[row + 1]
                row, anchor = row[inside], anchor[inside]
                change = np.zeros(len(words.text) + 1, np.int64)
                np.add.at(change, np.maximum(anchor - reach, begin[row]), 1)
                np.add.at(change, np.minimum(anchor + reach + 1, begin[row + 1]), -1)
                first, value = ngrams(words, n)
                near = np.cumsum(change)[first] > 0
                first, value = first[near], value[near]
                text = words.text[first]
                start, end = (x - words.offsets[text] for x in (words.start[first], words.end[first + n - 1]))
                columns = [pa.array(value.view(np.int64)), batch.column(0).take(pa.array(text + at))]
                columns += map(pa.array, (first - begin[text], (start << 32) | end, np.isin(first, anchor)))
                yield pa.record_batch(columns, ["key", "id", "word", "span", "anchor"])

    return run


def bridge(runs: list[tuple[int, int, int]], percent: int) -> list[tuple[int, int]]:
    """Join runs (first word, end, word from which on an earlier run touches it) over short gaps.

    A gap is bridged if it and as many words on each side as the shorter side has are shared to
    ``percent`` / 100.  Returns the first and the last run of each passage.
    """
    done: list[list[int]] = []
    for i, (low, high, touch) in enumerate(runs):
        now = [low, high, touch, i, i]
        while done:
            left = done[-1]
            gap, side = now[0] - left[1], min(left[1] - left[0], now[1] - now[0])
            if left[1] < now[2] and 100 * gap > (100 - percent) * (gap + 2 * side):
                break
            now = [left[0], now[1], left[2], left[3], now[4]]
            done.pop()
        done.append(now)
    return [(a, b) for *_, a, b in done]


_RESULT = "doc_id long, start long, end long, n_words long, groups array<long>, kept boolean"


def _passages(least: int, percent: int):
    """Join each text's units into passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, units in zip(batch.column(0).to_pylist(), batch.column(1)):
                unit = dict(zip([*_UNIT, "group", "earliest"], units.values.flatten()))
                order = np.argsort(unit["word"].to_numpy(), kind="stable")
                word, words, after, start, end = (unit[c].to_numpy()[order] for c in _UNIT)
                group, earliest = unit["group"].take(pa.array(order)), unit["earliest"].to_numpy(zero_copy_only=False)[order]
                high = np.maximum.accumulate(word + words)
                first = np.flatnonzero(np.concatenate([[True], word[1:] > high[:-1]]))
                stop = np.append(first[1:], len(word))
                runs = list(zip(word[first].tolist(), high[stop - 1].tolist(), np.minimum.reduceat(after, first).tolist()))
                for a, b in bridge(runs, percent):
                    size, own = runs[b][1] - runs[a][0], slice(first[a], stop[b])
                    if size >= least:
                        groups = sorted(set(group[own].drop_null().to_pylist()))
                        found.append((doc_id, int(start[own].min()), int(end[own].max()), size, groups, bool(earliest[own].all())))
            names = [c.split()[0] for c in _RESULT.split(", ")]
            kinds = [*[pa.int64()] * 4, pa.list_(pa.int64()), pa.bool_()]
            yield pa.record_batch([pa.array([x[i] for x in found], k) for i, k in enumerate(kinds)], names)

    return run


def _shared_runs(texts: DataFrame, n: int, least: int) -> DataFrame:
    """Runs of ``n`` words that stand in several texts, as units; any ``least`` / 2 shared words in a row are covered."""
    anchors = texts.mapInArrow(_anchors(n, max(least // 2 - n + 1, 1)), "key long, id long, word long").persist(StorageLevel.DISK_ONLY)
    ends = [F.min("id").alias("first"), F.max("id").alias("last")]
    shared = anchors.groupBy("key").agg(*ends).where("first != last").select("key").checkpoint()
    near = anchors.join(sent(shared), "key").groupBy("id").agg(F.collect_set("word").alias("anchors")).checkpoint()
    anchors.unpersist()
    runs = texts.join(near, "id").select("id", "text", "anchors").mapInArrow(_runs(n, 2 * least), "key long, id long, word long, span long, anchor boolean")
    runs = runs.persist(StorageLevel.DISK_ONLY)
    shared = runs.groupBy("key").agg(*ends).where("first != last").select("key", "first").checkpoint()
    found = runs.join(sent(shared), "key").select(
        "id", "word", F.lit(n).cast("long").alias("words"), F.col("word").alias("after"), F.expr("span >> 32").alias("start"),
        F.expr("span & 4294967295L").alias("end"), F.when(F.col("anchor"), F.col("key")).alias("group"), (F.col("id") == F.col("first")).alias("earliest"),
    ).checkpoint()
    runs.unpersist()
    return found


def repeated_passages(texts: DataFrame, least_words: int = 30, sentence_words: int = 6, words: int = 5, percent: int = 80, recall: float = 0.99, run_words: int = 10) -> DataFrame:
    """Passages of ``least_words`` or more words that recur in the corpus.

    ``texts`` has ``doc_id`` and ``text``.  Words recur if they stand in a run of ``run_words`` words that
    another text holds too, or in a sentence that is like another.  Sentences end at a full stop,
    exclamation or question mark before white space, and at line feeds; those under
    ``sentence_words`` words count only by their runs.  Two sentences are alike from a Jaccard similarity of
    ``percent`` / 100 of their ``words``-word shingles on.  Edited words between recurring ones belong to
    the passage (:func:`bridge`).  Returns ``doc_id``, ``start`` and ``end`` in bytes of UTF-8, ``n_words``,
    ``groups`` (ids that copies of the passage have in common) and ``kept``: whether each part is the
    earliest of its kind, by document id.  Null texts and rows with a null id have no passages.
    """
    texts = texts.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    schema = ", ".join(f"{c} long" for c in _PLACES)
    keys = texts.mapInArrow(_bands(words, sentence_words, tune_bands(percent / 100, recall)), "key long, set_id long").persist(StorageLevel.DISK_ONLY)
    shared = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub != last").select("key", "hub").checkpoint()
    lists = keys.join(sent(shared), "key").distinct().checkpoint()
    keys.unpersist()

    places = texts.mapInArrow(_places(words, sentence_words), schema)
    wanted = sent(lists.select("set_id").distinct().checkpoint())
    sets = places.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(*(F.min(c).alias(c) for c in ("id", "size", "bits"))).checkpoint()
    links = link_sets(lists, sets, texts, lambda column: SentenceSets(column, words, sentence_words), percent, ["bits"])
    groups = connected_components(links, "a", "b").toDF("set_id", "group").checkpoint()

    copied = places.groupBy("set_id").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    copied = copied.join(groups, "set_id", "left").where("low != high or group is not null").withColumn("group", F.coalesce("group", "set_id")).checkpoint()
    earliest = copied.groupBy("group").agg(F.min("low").alias("first"))
    copied = sent(copied.select("set_id", "group").join(earliest, "group").checkpoint())
    found = places.join(copied, "set_id").select("id", *_UNIT, "group", (F.col("id") == F.col("first")).alias("earliest"))
    units = found.union(_shared_runs(texts, run_words, least_words))
    units = units.groupBy("id").agg(F.collect_list(F.struct(*units.columns[1:])).alias("units"))
    return units.mapInArrow(_passages(least_words, percent), _RESULT)
