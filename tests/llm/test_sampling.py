"""Vector codes, source mixes and target sampling against plain versions of them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import corpus, empty
from pyspark.sql import functions as F

from shoplens.llm.mixing import mix_sources, mixed_texts, source_targets
from shoplens.llm.target_sampling import draw_like_target, radix_order
from shoplens.llm.vector_codes import dot_products, encode_vectors, fit_codebooks, with_group_error

VECTORS = "vec_id long, embedding array<float>, label int, error string"


def test_dot_products_are_exact_for_large_integers():
    rng = random.Random(5)
    numbers = lambda n: [[rng.randint(-(2**28), 2**28) for _ in range(16)] for _ in range(n)]
    a, b = numbers(20), numbers(9) + [[0] * 16, [-(2**28)] * 16]
    want = [[sum(x * y for x, y in zip(u, v)) for v in b] for u in a]
    assert dot_products(np.array(a), np.array(b)).tolist() == want


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes and errors by the rules, one number after the other."""
    kept = [(i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[[math.floor(x * scale) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: kept[k][:2])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda book, x: min(range(len(book)), key=lambda e: (gap(book[e], x), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = defaultdict(list)
            for x in cut:
                near[best(book, x[p])].append(x[p])
            for e, xs in near.items():
                book[e] = [sum(column) // len(xs) for column in zip(*xs)]
    codes = [[best(books[p], x[p]) for p in range(parts)] for x in cut]
    errors = [sum(gap(books[p][c], x[p]) for p, c in enumerate(code)) for code, x in zip(codes, cut)]
    return books, Counter((i, tuple(code), error, label) for (i, _, label), code, error in zip(kept, codes, errors))


def test_vector_codes_equal_plain_ones(spark):
    rng = random.Random(2)
    single = lambda x: float(np.float32(x))
    rows = [(i * 7 % 301, [single(rng.gauss(0, 0.3)) for _ in range(8)], rng.choice([None, 1, 1, 2])) for i in range(300)]
    rows += [(900, rows[3][1], 1), (901, rows[3][1], 1), rows[5]]
    odd = [(902, None, 1), (903, [], 1), (904, [None] * 8, 1), (905, [math.nan] * 8, 2), (906, [math.inf] * 8, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], VECTORS).repartition(5)
    books, want = plain_codes(rows, parts=4, entries=20, rounds=3, scale=1024)
    got_books = fit_codebooks(df, parts=4, entries=20, rounds=3)
    assert got_books.tolist() == books
    coded = with_group_error(encode_vectors(df, got_books), "label", "label_error").collect()
    assert Counter((r.vec_id, tuple(r.codes), r.error, r.label) for r in coded) == want
    by_label = Counter()
    for (_, _, error, label), n in want.items():
        by_label[label] += error * n
    assert all(r.label_error == by_label[r.label] for r in coded)


def test_vector_codes_of_unusable_tables(spark):
    none = spark.createDataFrame([(1, None, 1, "x"), (2, [], 1, "x")], VECTORS)
    assert fit_codebooks(none) is None
    assert with_group_error(encode_vectors(none, None), "label", "label_error").count() == 0
    uneven = spark.createDataFrame([(1, [1.0] * 8, 1, "x"), (2, [1.0] * 4, 1, "x")], VECTORS)
    with pytest.raises(Exception, match="equally long"):
        fit_codebooks(uneven)


def plain_targets(sizes, weights, share, most):
    """Share words out by weight again and again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("share", [0.4, 1.0, 1.5, 1.99])
def test_targets_equal_repeated_sharing(spark, share):
    sizes = {"a": 10, "b": 5000, "é": 300, "z": 0, None: 77, "m": 40, "n": 2900}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, [3, 1, 2], share, 2).collect()}
    assert got == pytest.approx(plain_targets(sizes, [3, 1, 2], share, 2))


def test_mix_meets_its_targets(spark, corpus):
    docs = corpus.withColumn("source", F.when(F.col("doc_id") % 4 > 0, "hot").when(F.col("doc_id") % 8 > 0, "b"))
    got = mix_sources(docs, [3, 1, 2], share=1.5).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs.repartition(3), [3, 1, 2], share=1.5).collect()))
    assert len(got) == docs.count()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    taken, sizes, targets = Counter(), Counter(), {}
    for r in got:
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in got)
    assert targets == pytest.approx(plain_targets(sizes, [3, 1, 2], 1.5, 2))
    assert all(taken[s] == math.floor(t + 0.5) for s, t in targets.items())
    # whole epochs come first: no document of a source is behind another by more than one epoch
    assert all(r.taken >= r.size for r in got if r.target >= r.source_size)


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one two' AS text", "'s' AS source", "1 + id % 2 * 3 AS good")
    mix = mix_sources(docs, [1], share=0.2, quality=F.col("good")).where("taken > 0")
    counts = {r.better: r["count"] for r in mix.groupBy((F.col("doc_id") % 2 == 1).alias("better")).count().collect()}
    assert sum(counts.values()) == 800 and 3 < counts[True] / counts[False] < 5


def test_mixed_texts_have_the_words_taken(spark, corpus):
    docs = corpus.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    mix = mix_sources(docs, [1], share=1.3)
    texts = mixed_texts(docs, mix).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("n"))
    assert {(r.doc_id, r.n) for r in texts.collect()} == {(r.doc_id, r.taken) for r in mix.where("taken > 0").collect()}


def test_radix_order_with_many_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice([7, 7, 7, -5, 2**33]), i if rng.random() < 0.9 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "score long, id long").repartition(7)
    got = radix_order(df, {"score": True, "id": False}, digit_bits=5, blocks=9).collect()
    assert sorted(r.position for r in got) == list(range(400))
    ordered = [(r.score, r.id or 0) for r in sorted(got, key=lambda r: r.position)]
    assert ordered == sorted(((s, i or 0) for s, i in rows), key=lambda r: (-r[0], r[1]))
    same = spark.createDataFrame([(1,)] * 5, "score long")
    assert sorted(r.position for r in radix_order(same, {"score": True}).collect()) == [0, 1, 2, 3, 4]


def plain_draw(docs, target, percent, least_words, buckets, most_words):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {i: features(text) for i, text in docs}
    s = Counter(b for _, f in found.values() for b in f)
    t = Counter(b for text in target for b in features(text)[1])
    n_s, n_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(buckets)]
    rows = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((i for i, (n, _) in found.items() if n >= least_words), key=lambda i: (-rows[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(order[: len(order) * percent // 100])}
    return {(i, *r, rank.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("most_words", [1, 3])
def test_draw_equals_plain_draw(spark, corpus, most_words):
    docs = corpus.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    long_word = spark.createDataFrame([(5000, "Ab" * 70 + " ab9 " + "ß" * 90 + " Ab/ab")], "doc_id long, text string")
    docs = docs.unionByName(long_word, allowMissingColumns=True)
    target = docs.where("doc_id % 5 = 0 OR text IS NULL")
    got = draw_like_target(docs, target, percent=40, least_words=4, buckets=500, most_words=most_words)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = plain_draw(rows, [r.text for r in target.collect()], 40, 4, 500, most_words)
    assert {tuple(r) for r in got.collect()} == want


def test_odd_tables(spark, corpus, empty):
    assert mix_sources(empty, [1]).count() == 0
    assert draw_like_target(empty, empty).count() == 0
    assert draw_like_target(corpus, empty).count() == corpus.count()
