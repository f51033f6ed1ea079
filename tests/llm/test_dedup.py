"""Similarity joins against comparisons of all pairs."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
from corpora import corpus, empty

from shoplens.llm.near_copies import ShingleSets, near_copies
from shoplens.llm.near_vectors import near_vectors
from shoplens.llm.repeated_lines import drop_lines, repeated_lines
from shoplens.llm.repeated_passages import repeated_passages
from shoplens.llm.words import first_time, text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def alike(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def components(nodes: list, linked) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(nodes):
            for b in nodes[i + 1 :]:
                if label[a] != label[b] and linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_near_copies_equal_all_pairs(corpus):
    rows = corpus.select("doc_id", "text").collect()
    sets = {r.doc_id: shingles(r.text) for r in rows if r.doc_id is not None}
    want = components(sorted(sets), lambda a, b: alike(sets[a], sets[b]))
    got = near_copies(corpus).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == want.get(r.id)
        assert r.id is None or r.n_shingles == len(sets[r.id])


def test_repeated_lines_equal_all_pairs(corpus):
    rows = sorted({(r.doc_id, r.text or "") for r in corpus.collect() if r.doc_id is not None})
    lines = [((i, k), shingles(line)) for i, text in rows for k, line in enumerate(text.split("\n")) if WORD.search(line)]
    want = {place for n, (place, own) in enumerate(lines) if any(alike(own, other) for _, other in lines[:n])}
    repeated = repeated_lines(corpus)
    assert {(r.id, r.line) for r in repeated.collect()} == want
    left = {r.doc_id: r.text for r in drop_lines(corpus, repeated).collect() if r.doc_id is not None}
    for i, text in rows:
        kept = "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in want)
        assert (left[i] or "") == kept


def test_shared_passage_is_found_in_both_texts(corpus):
    last = sorted(r.doc_id for r in corpus.select("doc_id").collect() if r.doc_id is not None)[-2:]
    found = {r.doc_id: r for r in repeated_passages(corpus).collect()}
    assert set(last) <= set(found)
    assert [found[i].kept for i in last] == [True, False]


def test_passages_are_found_without_whole_shared_sentences(spark):
    """All texts are made up of numbered words."""
    own = lambda name, n: [f"{name}{i}" for i in range(n)]
    part, left, right = own("p", 40), own("l", 19), own("r", 19)
    texts = [
        [*own("a", 30), *part, *own("b", 30)],
        [*own("c", 7), *part, *own("d", 50)],
        [*own("e", 20), *left, "end.", "One", *own("x", 5), "end.", *right, "end.", *own("f", 9)],
        [*own("g", 33), *left, "end.", "One", *own("y", 5), "end.", *right, "end.", *own("h", 9)],
        [*own("i", 20), *part[:25], *own("j", 20)],
    ]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: (rows[r.doc_id][1].encode()[r.start : r.end].decode().split(), r.n_words, r.kept) for r in found}
    assert len(found) == len(got) == 4
    assert got[0] == (part, 40, True) and got[1] == (part, 40, False)
    assert got[2] == (texts[2][20:-9], 47, True) and got[3] == (texts[3][33:-9], 47, False)
    groups = {r.doc_id: set(r.groups) for r in found}
    assert groups[0] & groups[1] and groups[2] & groups[3] and not groups[0] & groups[2]


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.25 * rng.standard_normal(16)).tolist(), i % 2, None) for i in range(120)]
    rows += [(200, rows[0][1], 0, 1.0), (201, None, 0, None), (202, [0.0] * 16, 0, None), (203, [float("nan")] * 16, 0, None)]
    rows += [(204, rows[1][1], None, None), (205, [], 1, None), (206, [1.0, 2.0], 1, None), (207, [2.0, 4.0], 1, None), (None, rows[2][1], 0, None)]
    usable = {i: (np.array(v), y) for i, v, y, _ in rows if i is not None and v and y is not None and np.isfinite(v).all() and any(v)}

    def linked(a: int, b: int) -> bool:
        (x, p), (y, q) = usable.get(a, (None, 0)), usable.get(b, (None, 0))
        return x is not None and y is not None and p == q and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    ids = sorted(r[0] for r in rows if r[0] is not None)
    want = components(ids, linked)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, vector double")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == want.get(r.id)
        assert r.n_links == (0 if r.id is None else sum(linked(r.id, i) for i in ids if i != r.id))
        assert r.kept == (r.id is None or r.id == r.component_id)


def test_empty_tables(spark, empty):
    assert near_copies(empty).collect() == repeated_lines(empty).collect() == repeated_passages(empty).collect() == []
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_sets_are_marked_where_they_come_first():
    rng, seen, known = np.random.default_rng(3), np.empty(0, np.int64), set()
    for _ in range(20):
        ids = rng.integers(-40, 40, rng.integers(0, 30))
        new, seen = first_time(ids, seen)
        for i, is_new in zip(ids.tolist(), new):
            assert is_new == (i not in known)
            known.add(i)
        assert seen.tolist() == sorted(known)


def test_shingles_of_a_large_column_take_little_memory():
    """Four megabytes of made-up words are worked on in small slices."""
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(300)) for i in range(2500)])
    tracemalloc.start()
    try:
        assert sum(len(ShingleSets(column, 5).id) for _, column in text_slices(texts)) == 2500
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
