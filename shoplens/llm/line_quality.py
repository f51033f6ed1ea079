"""Document quality from its lines: a linear-chain conditional random field marks each line as content or boilerplate.

The field is trained on a bounded sample of labelled documents.  Their lines have no labels of
their own, so a logistic model of single lines is fitted to the document labels first; a line of a
bad document counts as boilerplate if that model agrees.  A document is kept if enough of its words
lie in lines that Viterbi decoding marks as content, unless a base rule rejects it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Words, find_words, ngrams, text_slices

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_LOUD = np.isin(np.arange(256), list(b"!?"))
_POINT = (np.arange(256) & 0xC0) != 0x80
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
FEATURES = 9


def _count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Set flags between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(flags)])[bounds]
    return total[1:] - total[:-1]


def _repeats(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each (group, value) occurs again, and whether it occurred before."""
    key = (group.astype(np.uint64) << np.uint64(54)) | (value >> np.uint64(10))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again, before


@dataclass
class Lines:
    """Features and words of each line of several texts, and the counts of the base rules per text."""

    text: np.ndarray
    words: np.ndarray
    features: np.ndarray
    base: dict[str, np.ndarray]


def read_lines(column: pa.Array) -> Lines:
    """Lines with a word of a large_binary column of texts."""
    words: Words = find_words(column, fold_case=False)
    data, offsets, texts = words.data, words.offsets, len(column)
    bounds = np.unique(np.concatenate([offsets, np.flatnonzero(data == ord("\n")) + 1]))
    line_of = np.searchsorted(bounds, words.start, "right") - 1
    lines = np.unique(line_of)
    text = np.searchsorted(offsets, bounds[lines], "right") - 1
    first, end = bounds[lines], bounds[np.minimum(lines + 1, len(bounds) - 1)]
    end = end - ((end > 0) & (data[np.maximum(end - 1, 0)] == ord("\n")) if len(data) else 0)
    _, duplicate = _repeats(text, words.range_hash(first, end))

    at, window = ngrams(words, 3)
    again, before = _repeats(words.text[at], window)
    covered = np.zeros(len(words.hash) + 3, bool)
    for k in range(3):
        covered[at[again | before] + k] = True
    covered = covered[: len(words.hash)]

    per_line = lambda flags: _count(flags, bounds)[lines]
    count = np.bincount(line_of, minlength=len(bounds))[lines]
    of_words = lambda flags: np.bincount(line_of, weights=flags, minlength=len(bounds))[lines]
    size = np.maximum(per_line(_POINT[data] & ~_SPACE[data]), 1)
    echo = np.zeros(len(words.hash), bool)
    echo[1:] = (words.hash[1:] == words.hash[:-1]) & (line_of[1:] == line_of[:-1])
    features = np.stack(
        [
            np.ones(len(lines)),
            np.minimum(np.log1p(count) / 5, 2),
            np.minimum(size / np.maximum(count, 1) / 10, 3),
            *(2 * np.sqrt(np.minimum(per_line(table[data]) / size, 1)) for table in (_SYMBOL, _UPPER, _DIGIT, _LOUD)),
            2 * of_words(echo) / np.maximum(count, 1),
            2 * of_words(covered) / np.maximum(count, 1),
        ],
        axis=1,
    )
    base = {
        "n_words": words.counts,
        "word_chars": _count(_POINT[data] & ~_SPACE[data], offsets),
        "n_symbols": _count(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(text[duplicate], minlength=texts),
        "n_repeat_words": np.bincount(words.text[covered], minlength=texts),
    }
    return Lines(text, count, features, base)


@dataclass
class LineModel:
    """Weights of a two-state field; state 1 is content."""

    line: np.ndarray
    start: np.ndarray
    step: np.ndarray

    def content(self, lines: Lines) -> np.ndarray:
        """Viterbi decoding of all texts at once: whether each line is content."""
        score = np.stack([np.zeros(len(lines.text)), lines.features @ self.line], axis=1)
        first = np.flatnonzero(np.diff(lines.text, prepend=-1))
        length = np.diff(np.append(first, len(lines.text)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        back = np.zeros((len(lines.text), 2), np.int8)
        best = score[first] + self.start
        ends = best.copy()
        for t in range(1, length.max(initial=0)):
            n = np.searchsorted(-length, -t)
            ways = best[:n, :, None] + self.step
            back[first[:n] + t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + score[first[:n] + t]
            ends[:n] = best
        state = np.zeros(len(lines.text), np.int8)
        now = ends.argmax(axis=1)
        for t in range(length.max(initial=0) - 1, -1, -1):
            n = np.searchsorted(-length, -t)
            state[first[:n] + t] = now[:n]
            now[:n] = back[first[:n] + t, now[:n]]
        return state == 1


def _climb(weights: np.ndarray, gradient, steps: int) -> np.ndarray:
    """Maximise by gradient steps whose size adapts to each weight (Adam)."""
    mean, power = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, steps + 1):
        g = gradient(weights)
        mean, power = 0.9 * mean + 0.1 * g, 0.99 * power + 0.01 * g * g
        weights = weights + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(power / (1 - 0.99**i)) + 1e-8)
    return weights


def train_line_model(texts: list[tuple[np.ndarray, bool]], weights: dict[bool, float], steps: int = 150, run: int = 30) -> LineModel:
    """Fit the field to labelled texts, each given as the features of its lines and whether it is good.

    ``weights`` says how much a good and a bad text count.  Longer texts are learned in runs of ``run``
    lines, so that they can be worked on side by side.
    """
    texts = [(x[i : i + run], y) for x, y in texts for i in range(0, len(x), run)]
    good = np.concatenate([np.full(len(x), y) for x, y in texts])
    features = np.concatenate([x for x, _ in texts])
    weight = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    single = _climb(np.zeros(FEATURES), lambda w: features.T @ (weight * (good - 1 / (1 + np.exp(-features @ w)))) - 1e-4 * w, steps)
    label = (good | (features @ single > 0)).astype(np.int64)

    count = np.array([len(x) for x, _ in texts])
    longest = count.max()
    there = np.arange(longest) < count[:, None]
    x = np.zeros((len(texts), longest, FEATURES))
    x[there] = features
    y = np.zeros((len(texts), longest), np.int64)
    y[there] = label
    follows = there[:, 1:]
    own = np.array([weights[y] for _, y in texts])
    seen_step = np.array([[own @ ((y[:, :-1] == a) & (y[:, 1:] == b) & follows).sum(axis=1) for b in (0, 1)] for a in (0, 1)])
    seen_start = np.bincount(y[:, 0], own, minlength=2)
    lines = own @ count

    def gradient(w: np.ndarray) -> np.ndarray:
        line, start, step = w[:FEATURES], w[FEATURES : FEATURES + 2], w[FEATURES + 2 :].reshape(2, 2)
        score = np.stack([np.zeros(there.shape), x @ line], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = start + score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + score[:, t]
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(step + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(follows[:, t, None], after, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        content = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * there
        pair = ahead[:, :-1, :, None] + step + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        pair = np.exp(np.where(follows[..., None, None], pair, -np.inf)).sum(axis=1)
        pair = np.tensordot(own, pair, axes=1)
        begin = own @ np.exp(ahead[:, 0] + behind[:, 0] - total[:, None])
        parts = [np.einsum("dt,dtf->f", own[:, None] * (y - content) * there, x), seen_start - begin, (seen_step - pair).ravel()]
        return np.concatenate(parts) / lines - 1e-4 * w

    w = _climb(np.concatenate([single, np.zeros(6)]), gradient, steps)
    return LineModel(w[:FEATURES], w[FEATURES : FEATURES + 2], w[FEATURES + 2 :].reshape(2, 2))


def _line_features():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                lines = read_lines(column)
                bounds = np.searchsorted(lines.text, np.arange(len(column) + 1))
                rows = [lines.features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([batch.column(0).slice(at, len(column)), pa.array(rows, pa.binary())], ["good", "features"])

    return run


def fit_line_model(texts: DataFrame, labels: DataFrame, sample: int = 2000) -> LineModel | None:
    """Train on all lines of at most ``sample`` labelled documents, up to half of them of each kind.

    ``texts`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    The sample follows a hash of the id, and each kind weighs as much as it has labels.  Without
    documents of both kinds there is no model: None.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    total = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    drawn = [known.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id")).limit(sample // 2) for kind in (True, False)]
    rows = texts.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("good", "text")
    rows = rows.mapInArrow(_line_features(), "good boolean, features binary").collect()
    rows = sorted((r.features, r.good) for r in rows if r.features)
    found = Counter(good for _, good in rows)
    if len(found) < 2:
        return None
    texts = [(np.frombuffer(x, np.float64).reshape(-1, FEATURES), good) for x, good in rows]
    return train_line_model(texts, {kind: total[kind] / found[kind] for kind in found})


def _judge(model: LineModel | None, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                lines = read_lines(column)
                content = np.ones(len(lines.text), bool) if model is None else model.content(lines)
                base = lines.base
                inside = np.bincount(lines.text, weights=lines.words * content, minlength=len(column))
                share = inside / np.maximum(base["n_words"], 1)
                failed = (base["n_words"] < 50) | (100 * base["n_repeat_words"] > 50 * base["n_words"])
                columns = {**base, "base_failed": failed, "content_share": share, "kept": ~failed & (share >= least)}
                yield pa.record_batch([batch.column(0).slice(at, len(column)), *map(pa.array, columns.values())], ["doc_id", *columns])

    return run


def judge_documents(texts: DataFrame, model: LineModel | None, least: float = 0.5) -> DataFrame:
    """Counts, base verdict, share of words in content lines and final verdict of every document.

    ``texts`` has ``doc_id`` and ``text``.  ``base_failed`` marks fewer than 50 words, or more than
    half of the words in 3-word windows that the text repeats.  ``kept`` asks for a content share
    of ``least`` besides.  A null or empty text has no words and fails.  Without a model every
    line is content.
    """
    counts = ", ".join(f"{c} long" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    schema = f"doc_id long, {counts}, base_failed boolean, content_share double, kept boolean"
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(_judge(model, least), schema)


def keep_good_documents(texts: DataFrame, model: LineModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``texts``, with all their columns, that :func:`judge_documents` keeps."""
    judge = _judge(model, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for verdict in judge(iter([batch.select(["doc_id", "text"])])):
                yield batch.slice(at, verdict.num_rows).filter(verdict.column("kept"))
                at += verdict.num_rows

    return texts.mapInArrow(run, texts.schema)
