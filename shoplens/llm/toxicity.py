"""Toxicity of texts by vote of their nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell toxic from other examples.  The examples lie in an
inverted index in blocks; for each block and term the index knows the largest weight.  A search visits
blocks by falling upper bound of their cosine and stops when no block left can beat the neighbours
found, so the neighbours are exact.  Neighbours vote with their cosine as weight, and a logistic curve
fitted to the examples' own votes turns the share of toxic votes into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import find_words, text_slices

_MARK = np.isin(np.arange(256), list(b".,;:!?"))
BLOCK = 64


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and frequency; a term is a word without one mark at its end, in lower case."""
    words = find_words(column)
    if not len(words.start):
        none = np.empty(0, np.int64)
        return none, none.astype(np.uint64), none
    end = words.end - (_MARK[words.data[words.end - 1]] & (words.end - words.start > 1))
    term = words.range_hash(words.start, end)
    order = np.lexsort((term, words.text))
    text, term = words.text[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])]))
    return text[first], term[first], np.diff(np.append(first, len(term)))


@dataclass
class Index:
    """Examples as unit vectors in blocks, with the largest weight of each term in each block."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    rate: float
    postings: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)
    most: np.ndarray | None = None
    curve: tuple[float, float] = (4.0, -2.0)

    def vector(self, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their weights in its unit vector."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        at, weight = at[known], (1 + np.log(count[known])) * self.idf[at[known]]
        return at, weight / max(np.linalg.norm(weight), 1e-300)

    def build(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors])
        weight = np.concatenate([w for _, w in vectors])
        blocks = -(-len(vectors) // BLOCK)
        self.most = np.zeros((len(self.terms), blocks))
        np.maximum.at(self.most, (term, example // BLOCK), weight)
        for t in np.unique(term):
            own = term == t
            self.postings[int(t)] = example[own], weight[own], np.searchsorted(example[own], np.arange(blocks + 1) * BLOCK)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest positive cosine, ties by place; ``but`` leaves one out."""
        bound = weights @ self.most[terms]
        places, cosines, worst = np.empty(0, np.int64), np.empty(0), 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(places) == k and bound[block] < worst - 1e-12):
                break
            sums = np.zeros(BLOCK)
            for t, w in zip(terms.tolist(), weights):
                if t in self.postings:
                    example, weight, cut = self.postings[t]
                    a, b = cut[block], cut[block + 1]
                    sums[example[a:b] - block * BLOCK] += w * weight[a:b]
            hit = np.flatnonzero(sums > 0)
            hit = hit[hit + block * BLOCK != but]
            places, cosines = np.append(places, hit + block * BLOCK), np.append(cosines, sums[hit])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
            worst = cosines[-1] if len(cosines) else 0.0
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic votes; half a vote always goes to the labels' overall rate."""
        return (self.toxic[places] @ cosines + 0.5 * self.rate) / (cosines.sum() + 0.5)

    def score(self, share: float) -> float:
        return float(1 / (1 + np.exp(-self.curve[0] * share - self.curve[1])))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, column in text_slices(batch.column(2)):
            text, term, count = _terms(column)
            cut = np.searchsorted(text, np.arange(len(column) + 1))
            rows = [[x[a:b].tobytes() for a, b in zip(cut, cut[1:])] for x in (term, count)]
            yield pa.record_batch([*(batch.column(i).slice(at, len(column)) for i in (0, 1)), *(pa.array(r, pa.binary()) for r in rows)], ["id", "toxic", "terms", "counts"])


def _document_counts(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, column in text_slices(batch.column(1)):
                term = _terms(column)[1]
                at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                total += np.bincount(at[terms[at] == term], minlength=len(terms))
        yield pa.record_batch([pa.array(np.arange(-1, len(terms))), pa.array(np.append(texts, total))], ["term", "count"])

    return run


def telling_terms(term: np.ndarray, toxic: np.ndarray, examples: tuple[int, int], most: int, least: float = 20.0, lift: float = 4.0, texts: int = 5) -> np.ndarray:
    """Terms at least ``lift`` times as common in one kind of example, and surely so by the likelihood ratio of their counts.

    A term must occur in ``texts`` examples of its kind, however many there are, so that terms of a rare
    topic or language count too.  Copies should be given once, or they make the words of one text telling.
    """
    names, place = np.unique(term, return_inverse=True)
    seen = np.stack([np.bincount(place, weights=toxic == y, minlength=len(names)) for y in (0, 1)])
    size = np.array(examples, np.float64)[:, None]
    parts = [(seen, size), (size - seen, size)]
    gain = sum((x * np.log(np.maximum(x, 1e-9) / np.maximum(n * x.sum(axis=0) / size.sum(), 1e-9))).sum(axis=0) for x, n in parts)
    part = (seen + 0.5) / (size + 1)
    gain[(np.maximum(part[0] / part[1], part[1] / part[0]) < lift) | (np.where(part[1] > part[0], seen[1], seen[0]) < texts)] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(names[best[2 * gain[best] >= least]])


def fit_index(texts: DataFrame, labels: DataFrame, sample: int = 3000, terms: int = 4000, k: int = 10) -> Index | None:
    """Index at most ``sample`` toxic and ``sample`` other examples, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Document frequencies come from all ``texts``.
    Without examples of both kinds, or without telling terms, there is no index: None.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long"))
    total = dict(labels.groupBy("toxic").count().collect())
    by_hash = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    chosen = texts.select("doc_id", "text").join(F.broadcast(by_hash[0].union(by_hash[1])), "doc_id").select("doc_id", "toxic", "text")
    rows = sorted(chosen.mapInArrow(_examples, "id long, toxic long, terms binary, counts binary").collect())
    toxic = np.array([r.toxic for r in rows], np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    split = [(np.frombuffer(r.terms, np.uint64), np.frombuffer(r.counts, np.int64)) for r in rows]
    once = list({(r.toxic, r.terms, r.counts): i for i, r in enumerate(rows)}.values())
    of = np.repeat(toxic[once], [len(split[i][0]) for i in once])
    names = telling_terms(np.concatenate([split[i][0] for i in once]), of, (int((toxic[once] == 0).sum()), int(toxic[once].sum())), terms)
    if not len(names):
        return None
    counts = dict(texts.select("doc_id", "text").mapInArrow(_document_counts(names), "term long, count long").groupBy("term").agg(F.sum("count")).collect())
    idf = np.log((1 + counts[-1]) / (1 + np.array([counts[i] for i in range(len(names))]))) + 1
    rate = total.get(1, 0) / (total.get(0, 0) + total.get(1, 0))
    index = Index(names, idf, np.array([r.id for r in rows]), toxic, rate)
    vectors = [index.vector(*x) for x in split]
    index.build(vectors)
    shares = np.array([index.vote(*index.nearest(*v, k, but=i)) for i, v in enumerate(vectors)])
    index.curve = _fit_curve(shares, toxic, np.where(toxic == 1, rate / toxic.mean(), (1 - rate) / (1 - toxic.mean())))
    return index


def _fit_curve(share: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Weighted logistic regression of the labels on the votes, by Newton steps with a small penalty."""
    x, w = np.stack([share, np.ones(len(share))], axis=1), np.array([4.0, -2.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (toxic - p)) - 0.01 * w
        w = w + np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope), -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def _score(sent, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index | None = sent.value
        for batch in batches:
            for at, column in text_slices(batch.column(1)):
                text, term, count = _terms(column)
                cut = np.searchsorted(text, np.arange(len(column) + 1))
                scores, found = [], []
                for a, b in zip(cut, cut[1:]):
                    places, cosines = np.empty(0, np.int64), np.empty(0)
                    if index is not None and b > a:
                        places, cosines = index.nearest(*index.vector(term[a:b], count[a:b]), k)
                    scores.append(0.0 if index is None else index.score(index.vote(places, cosines)))
                    found.append([] if index is None else index.ids[places].tolist())
                columns = [batch.column(0).slice(at, len(column)), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["doc_id", "score", "neighbours"])

    return run


def score_toxicity(texts: DataFrame, index: Index | None, k: int = 10) -> DataFrame:
    """``doc_id``, probability ``score`` that a text is toxic, and its ``neighbours`` (ids of examples, nearest first).

    ``texts`` has ``doc_id`` and ``text``.  A text without known terms, an empty or a null text has no
    neighbours and gets the score of the labels' overall rate.  Without an index all scores are 0.
    """
    sent = texts.sparkSession.sparkContext.broadcast(index)
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(sent, k), "doc_id long, score double, neighbours array<long>")
