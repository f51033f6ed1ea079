"""Quality, toxicity, secrets, language model, encoding and packing against plain recomputation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from corpora import corpus, empty
from pyspark.sql import functions as F
from test_dedup import LOWER, WORD
from tokenizers import Tokenizer

from shoplens.llm import encoding
from shoplens.llm.encoding import RunEncoder, encode_documents, tokenizer_path
from shoplens.llm.language_model import score_texts
from shoplens.llm.line_quality import fit_line_model, judge_documents
from shoplens.llm.packing import pack_documents, plan_bins
from shoplens.llm.secrets import KINDS, find_secrets, mask_secrets, secret_report
from shoplens.llm.toxicity import fit_index, score_toxicity, telling_terms

PATH = tokenizer_path("word_bpe_49k.json")


def test_tree_concatenation_equals_the_library():
    rng = random.Random(2)
    parts = ["a", "the", "'s", "'re", "'", "!", "?!", "1", "23", "é", "é", "漢", "😀", "<|endoftext|>", "İ", "ß", "tion", ". ", " ", "\x1c", "Σ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)]
    library = Tokenizer.from_file(PATH)
    for leaf in (2, 16):
        encoder = RunEncoder(PATH, leaf, capacity=500)
        for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.large_binary()))):
            want = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, np.uint32).tolist() == want
            assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_encoding_and_packing(corpus, empty):
    ids = {r.doc_id: r.ids for r in encode_documents(corpus, PATH).collect()}
    packed = pack_documents(corpus, PATH, size=64)
    assert dict(packed.dtypes)["piece"] == "int"
    pieces = packed.collect()
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
        own = np.array([*ids[p.doc_id], 1], np.uint32)[p.start : p.start + p.length]
        assert len(own) == p.length and zlib.crc32(own.tobytes()) == p.ids_crc32
    assert max(used.values()) <= 64
    assert len(used) <= math.ceil(sum(used.values()) / 64) + 2
    assert encode_documents(empty, PATH).collect() == pack_documents(empty, PATH).collect() == []


def test_bins_hold_every_piece_once():
    rng = random.Random(5)
    for _ in range(200):
        counts = np.array([0] + [rng.choice([0, 0, 1, 2, 50]) for _ in range(30)])
        packed = Counter()
        for repeats, content in plan_bins(counts):
            assert sum(content) <= 30
            packed.update({n: repeats * c for n, c in Counter(content).items()})
        assert all(packed[n] == c for n, c in enumerate(counts))


def test_language_model_base_is_exact_and_model_beats_it(corpus, empty):
    rows = [(r.doc_id, WORD.findall((r.text or "").translate(LOWER)) + [None]) for r in corpus.collect()]
    held = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, words in rows if not held(i) for w in words)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((i or -1, len(w), sum(counts[x] > 0 for x in w), sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (kinds + 1))) for x in w)) for i, w in rows)
    got = score_texts(corpus).collect()
    assert {r.train_tokens for r in got} == {total}
    for a, b in zip(want, sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in got)):
        assert a[:3] == b[:3] and math.isclose(a[3], b[3], rel_tol=1e-9)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert all(r.held_out == held(r.doc_id) and r.score < 0 for r in got)
    assert score_texts(empty).collect() == []


def test_language_model_equals_plain_interpolation(corpus):
    """Exact estimates and the same weights by expectation-maximisation, word by word."""
    rows = [(r.doc_id, WORD.findall((r.text or "").translate(LOWER))) for r in corpus.collect()]
    part = lambda i: 0 if i is None else zlib.crc32(str(i).encode()) % 10

    def count(parts: set) -> list[Counter]:
        out = [Counter(), Counter(), Counter()]
        for i, words in rows:
            if part(i) in parts:
                padded = [None, None, *words, None]
                out[0].update((w,) for w in padded[2:])
                for n in (2, 3):
                    out[n - 1].update(tuple(padded[k : k + n]) for k in range(len(padded) - n + 1))
        return out

    def estimates(words: list, counts: list[Counter], kinds: int):
        total, padded = sum(counts[0].values()), [None, None, *words, None]
        for k in range(2, len(padded)):
            c = counts[0][(padded[k],)]
            found, level = [(c + 0.1) / (total + 0.1 * (kinds + 1))], (0, 0)
            for n in (2, 3):
                context = counts[n - 2][tuple(padded[k - n + 1 : k])]
                found.append(counts[n - 1][tuple(padded[k - n + 1 : k + 1])] / context if context and c else 0)
                level = (n, context.bit_length()) if context else level
            yield level, found

    full = count(set(range(1, 10)))
    kinds, deleted, weights = len(full[0]), count(set(range(2, 10))), {}
    held = [x for i, words in rows if part(i) == 1 for x in estimates(words, deleted, kinds)]
    for _ in range(50):
        sums = {}
        for level, found in held:
            mixed = [w * p for w, p in zip(weights.get(level, [1 / 3] * 3), found)]
            total = sums.setdefault(level, [1, 0, 0])
            for n in range(3):
                total[n] += mixed[n] / sum(mixed)
        weights = {level: [x / sum(total) for x in total] for level, total in sums.items()}
    score = lambda words: sum(math.log10(sum(w * p for w, p in zip(weights.get(level, [1, 0, 0]), found))) for level, found in estimates(words, full, kinds))
    want = sorted((i or -1, score(words)) for i, words in rows)
    for (i, a), (j, b) in zip(want, sorted((r.doc_id or -1, r.score) for r in score_texts(corpus).collect())):
        assert i == j and math.isclose(a, b, rel_tol=0.02)


def test_rare_ngrams_count_in_a_large_corpus(spark):
    """Word sequences seen three times among over three million tokens still tell which word follows; all texts are made up."""
    ids = {k: [i for i in range(4000) if zlib.crc32(str(i).encode()) % 10 == k] for k in (0, 1, 2, 3)}
    pairs = " ".join(f"left{i} right{i}" for i in range(200))
    rows = [(i, " ".join(f"w{(i * 31 + k * k) % 977}" for k in range(9000))) for i in ids[3][:360]]
    rows += [(ids[1][0], pairs), (ids[2][0], pairs), (ids[2][1], pairs), (ids[0][0], pairs), (ids[0][1], " ".join(sorted(pairs.split())))]
    score = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    seen, unseen = (score[i] for i in ids[0][:2])
    assert seen.train_tokens > 3_000_000 and math.isclose(seen.base_score, unseen.base_score)
    assert seen.score > unseen.score + 100


def test_quality_counts_and_verdicts(spark, corpus, empty):
    for r in judge_documents(corpus, None).join(corpus.select("doc_id", "text").distinct(), "doc_id").collect():
        words, seen, copies = WORD.findall(r.text or ""), set(), 0
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        for line in filter(WORD.search, (r.text or "").split("\n")):
            copies += line in seen
            seen.add(line)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), copies, len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and r.kept != r.base_failed
    rng = random.Random(1)
    line = lambda end: " ".join("".join(rng.choices("abcdefg", k=5)) + end for _ in range(20))
    rows = [(i, "\n".join(line("" if i % 2 else "###") for _ in range(5))) for i in range(80)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_line_model(texts.where("doc_id < 40"), texts.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert all(r.kept == (r.doc_id % 2 == 1) for r in judge_documents(texts, model).collect())
    assert judge_documents(empty, model).collect() == []
    assert fit_line_model(empty, texts.selectExpr("doc_id", "1 quality").limit(0)) is None


def test_quality_learns_from_all_lines_and_rare_kinds(spark):
    """Made-up texts: menus follow 40 lines of prose, and only 6 of 3,000 labelled documents are bad."""
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choices("river stone under a quiet green hill they walked slowly home".split(), k=12)) + "."
    menu = lambda: rng.choice(["Home | Login | Cart", "Share this", "Next page >", "Terms | Privacy"])
    bad = lambda: "\n".join([prose() for _ in range(40)] + [menu() for _ in range(400)])
    texts = [bad() if i % 500 == 0 else "\n".join(prose() for _ in range(6)) for i in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_line_model(df, df.selectExpr("doc_id", "cast(doc_id % 500 > 0 as int) quality"), sample=400)
    judged = judge_documents(df, model).where("not base_failed").collect()
    assert judged and all(r.kept == (r.doc_id % 500 > 0) for r in judged)


def test_toxicity_follows_the_examples(spark, empty):
    rng = random.Random(3)
    words = lambda extra: " ".join(rng.choices("abcdefghijklmnopqrstuvw", k=30) + [extra])
    rows = [(i, words("vile" if i % 4 == 0 else "kind")) for i in range(200)] + [(900, None), (901, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    index = fit_index(texts, texts.where("doc_id < 120").selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) toxic"))
    for r in score_toxicity(texts, index).collect():
        assert 0 <= r.score <= 1 and (r.score >= 0.5) == (r.doc_id < 900 and r.doc_id % 4 == 0)
    # the block-wise search equals a full comparison
    vectors = [dict(), *({} for _ in index.ids)][1:]
    for term, (example, weight, _) in index.postings.items():
        for e, w in zip(example, weight):
            vectors[e][term] = w
    for v in vectors[:40]:
        cosines = np.array([sum(w * v.get(t, 0) for t, w in u.items()) for u in vectors])
        _, found = index.nearest(np.array(list(v)), np.array(list(v.values())), 10)
        assert np.allclose(found, np.sort(cosines[cosines > 0])[::-1][:10])
    assert score_toxicity(empty, index).collect() == []
    assert {r.score for r in score_toxicity(texts, None).collect()} == {0.0}


def test_terms_of_a_rare_topic_are_telling():
    """Term 1 is in 16 of 1,000 toxic examples, term 2 in 4, term 3 in all examples."""
    toxic = np.repeat([1, 1, 1, 0], [16, 4, 1000, 1000])
    term = np.repeat(np.array([1, 2, 3, 3], np.uint64), [16, 4, 1000, 1000])
    assert telling_terms(term, toxic, (1000, 1000), 10).tolist() == [1]


def test_secrets_are_found_and_masked(spark):
    """All keys are made up."""
    key = "q7Zp2LxV9cTn4RkW8sYd3HmB6gJf"
    cases = {
        'é Password = "hunter2hunter2" x': ["assign"],
        "token: short secret=abc": [],
        "AKIA" + "Z9" * 6 + " AKIA123": ["access"],
        "0f" * 16 + " " + "0f" * 15: ["hex"],
        f"see {key} there": ["random"],
        f"API_KEY:{key}": ["assign"],
        "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1": [],
        "": [],
        None: [],
    }
    texts = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, secrets_of string")
    for r, (text, kinds) in zip(find_secrets(texts).orderBy("doc_id").collect(), cases.items()):
        assert [KINDS[s.kind] for s in r.secrets] == kinds
        assert all(text[s.start : s.end] == s.word for s in r.secrets)
    masked = [r.text for r in mask_secrets(texts).orderBy("doc_id").collect()]
    assert masked[0] == 'é <assign>" x' and masked[4] == "see <random> there" and masked[-1] is None


def test_known_secrets_equal_plain_patterns(spark, empty):
    """Texts strung together from made-up fragments, some with hundreds of matches."""
    rng = random.Random(8)
    parts = ['password="', "Token: ", "api_key=", "API-KEY=", "secret", "AKIA", "Z9" * 6, "0f" * 16, "hunter2hunter2", "é😀", " ", "\n", "'", ":", "=", "x"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 5, 30, 2000]))) for _ in range(200)]
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [(assign, lambda m: len(m[2]) >= 8), ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    found = secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = sorted((m.start(), i, m.end()) for i, (pattern, passes) in enumerate(kinds) for m in re.finditer(pattern, texts[r.doc_id]) if passes(m))
        text = ",".join(f"{KINDS[i]}:{start}:{end}" for start, i, end in spans)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(i == k for _, i, _ in spans) for k in range(3)]
    assert secret_report(empty).collect() == []


def test_random_keys_are_told_from_ordinary_words(spark):
    """Made-up names with numbers in them, and random keys of 24 letters and digits."""
    ordinary = """covid19vaccinationcentre chapter12section4paragraph 2024-01-15T09-30-00Z-backup IMG_20240115_093000_LARGE
        ISO9001certifiedcompany2015 release_notes_version_2_14_final images/2023/station-photo-7""".split()
    rng = random.Random(6)
    keys = ["".join(rng.choices("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(200)]
    texts = spark.createDataFrame([(w, w in keys) for w in ordinary + keys], "text string, key boolean")
    hits = [r.key for r in find_secrets(texts).where("size(secrets) > 0").collect()]
    assert all(hits) and len(hits) > 170


def test_tokenizer_gets_new_runs_in_small_groups(monkeypatch):
    """What the tokenizer returns for a run is far larger than its ids, so few runs are worked on at once; the words are made up."""
    monkeypatch.setattr(encoding, "ENCODED_RUNS", 100)
    encoder, sizes = RunEncoder(PATH), []
    library = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(library, name)

    encoder.tokenizer = Watched()
    text = " ".join(f"w{i}" for i in range(1000))
    (ids,) = encoder.encode(pa.array([text], pa.large_binary()))
    assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 1000 and max(sizes) <= 100


def test_words_reach_the_tokenizer_in_joined_texts():
    """New words cost one text for many of them, with or without signs after them, and stay right when others push them out; the words are made up."""
    rng = random.Random(8)
    syllables = "ba ne ti ko ru sé ñu öl ÉL mo".split()
    words = sorted({"".join(rng.choices(syllables, k=5)) for _ in range(2000)})
    signs = ["", "", ".", ",", "!!", "###", ".***", "[", "]_", "\\^`", "'", "'s", "'!", "...'ll", "=\u0338", "\u0301"]
    encoder, sizes = RunEncoder(PATH, capacity=700), []
    library = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(library, name)

    encoder.tokenizer = Watched()
    plain = " ".join(f"{w}{s} " for w in words for s in ("", "###"))
    (ids,) = encoder.encode(pa.array([plain], pa.large_binary()))
    assert np.frombuffer(ids, np.uint32).tolist() == library.encode(plain, add_special_tokens=False).ids
    assert sum(sizes) < len(words) / 10
    for _ in range(5):
        texts = [" ".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randint(0, 90))) for _ in range(20)]
        for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.large_binary()))):
            assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.runs) <= 700
