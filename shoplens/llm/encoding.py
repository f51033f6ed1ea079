"""Byte-pair encoding and decoding of whole documents, equal to the ``tokenizers`` library's result.

A tokenizer with word ends encodes runs of text between white space on their own, so each distinct
run is encoded once per task and looked up afterwards.  A long run, such as text without blanks, is
encoded by tree concatenation: its parts are encoded in parallel, then pairs of neighbours are
joined.  At each join a window of units around the cut is encoded again, and grows until its outer
units agree with both sides; what lies beyond an agreed unit is final.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from shoplens.llm.words import text_slices


#: Bytes of text that are encoded at once; the more, the fewer runs are looked up again.
ENCODED_BYTES = 1 << 21
#: New runs that the tokenizer gets at once; it returns an object of about a kilobyte for each.
ENCODED_RUNS = 1 << 12
#: New words in a text of their own: one long text costs half as much as its words one by one.
JOINED_WORDS = 64
#: Letters up to Latin-1.  A run of them is one word to the tokenizer.
LETTER = "[a-zA-ZÀ-ÖØ-öø-ÿ]"
#: Signs that end a word; not the apostrophe, as some contractions are words.
AFTER_WORD = rf"({LETTER})([!-&(-/:-@\[-`{{-~]+)([ \n])"


class Unit(NamedTuple):
    """The ids that stand for a range of characters; no token crosses its borders."""

    start: int
    end: int
    ids: tuple[int, ...]


def _units(encoding: Encoding, begin: int, end: int) -> list[Unit]:
    """Units of the encoded characters from ``begin`` to ``end``, without gaps."""
    starts, groups, reach = [], [], -1
    for token, (first, last) in zip(encoding.ids, encoding.offsets):
        if first < reach:
            groups[-1].append(token)
        else:
            starts.append(begin + first)
            groups.append([token])
        reach = max(reach, last)
    starts[:1] = [begin] if starts else []
    return [Unit(a, b, tuple(g)) for a, b, g in zip(starts, [*starts[1:], end], groups)]


class RunEncoder:
    """Encodes runs of text without blanks and keeps up to ``capacity`` results beside those of the texts at hand.

    They are kept as two Arrow columns, which take a tenth of the memory of Python objects.
    """

    def __init__(self, path: str, leaf: int = 16, capacity: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special_ids = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile(f"({'|'.join(map(re.escape, self.special_ids))})" if self.special_ids else "(?!)")
        self.leaf, self.capacity = leaf, capacity
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.runs, self.ids = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.uint32()))
        self.age = np.empty(0, np.int64)

    def _join(self, text: str, left: list[Unit], right: list[Unit]) -> list[Unit]:
        size = 2
        while left and right:
            i, j, margin = max(0, len(left) - size), min(len(right), size), min(len(right), 2 * size)
            begin, end = left[i].start, right[margin - 1].end
            window = _units(self.tokenizer.encode(text[begin:end], add_special_tokens=False), begin, end)
            if i == 0 or window[:1] == left[i : i + 1]:
                if j == len(right):
                    return left[:i] + window
                if right[j - 1] in window:
                    return left[:i] + window[: window.index(right[j - 1]) + 1] + right[j:]
            size *= 2
        return left or right

    def encode_long(self, texts: list[str]) -> list[list[int]]:
        """Ids of long runs, by tree concatenation of what lies between special tokens."""
        pieces = [[x for x in self.special.split(t) if x] for t in texts]
        plain = iter(self._concatenate([x for p in pieces for x in p if x not in self.special_ids]))
        return [[i for x in p for i in ([self.special_ids[x]] if x in self.special_ids else next(plain))] for p in pieces]

    def _concatenate(self, texts: list[str]) -> list[list[int]]:
        parts = []
        for text in texts:
            count = 1
            while len(text) > self.leaf * count:
                count *= 2
            cuts = [len(text) * i // count for i in range(count + 1)]
            parts.append(list(zip(cuts, cuts[1:])))
        leaves = iter(self.tokenizer.encode_batch([t[a:b] for t, p in zip(texts, parts) for a, b in p], add_special_tokens=False))
        out = []
        for text, cuts in zip(texts, parts):
            level = [_units(next(leaves), a, b) for a, b in cuts]
            while len(level) > 1:
                level = [self._join(text, a, b) for a, b in zip(level[::2], level[1::2])]
            out.append([token for unit in level[0] for token in unit.ids])
        return out

    def learn(self, runs: pa.Array) -> pa.Array:
        """Ids of these different runs; they stay known, and of the others those used last."""
        place = pc.index_in(runs, value_set=self.runs)
        missing = runs.filter(place.is_null())
        self.age += 1
        self.age[place.drop_null().to_numpy()] = 0
        new = [self._encode_runs(missing.slice(i, ENCODED_RUNS)) for i in range(0, len(missing), ENCODED_RUNS)]
        place = pc.if_else(place.is_null(), pa.array(np.cumsum(place.is_null()) - 1 + len(self.runs), pa.int32()), place)
        self.runs, self.ids = pa.concat_arrays([self.runs, missing]), pa.concat_arrays([self.ids, *new])
        self.age = np.concatenate([self.age, np.zeros(len(missing), np.int64)])
        found = self.ids.take(place)
        if len(self.runs) > self.capacity:
            keep = np.sort(np.argsort(self.age, kind="stable")[: self.capacity // 2])
            self.runs, self.ids, self.age = self.runs.take(pa.array(keep)), self.ids.take(pa.array(keep)), self.age[keep]
        return found

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        short = pc.less_equal(pc.utf8_length(runs), self.leaf).to_numpy(zero_copy_only=False)
        words = short & pc.match_substring_regex(runs, f"^{LETTER}+$").to_numpy(zero_copy_only=False)
        ids = self._encode_words(runs.filter(pa.array(words)).to_pylist())
        if ids is None:
            words, ids = np.zeros(len(runs), bool), self.ids[:0]
        direct = self.tokenizer.encode_batch_fast(runs.filter(pa.array(short & ~words)).to_pylist(), add_special_tokens=False)
        others = [x.ids for x in direct] + self.encode_long(runs.filter(pa.array(~short)).to_pylist())
        order = np.concatenate([np.flatnonzero(x) for x in (words, short & ~words, ~short)])
        return pa.concat_arrays([ids, pa.array(others, ids.type)]).take(pa.array(np.argsort(order)))

    def _encode_words(self, words: list[str]) -> pa.Array | None:
        """Ids of words of letters, told apart by the tokens that end a word; none if these don't tell."""
        texts = [" ".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        ids = np.array([i for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in x.ids], np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(words):
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a large_binary column without nulls, 4 bytes each in the machine's order."""
        texts = pc.ascii_split_whitespace(self._fold(column.cast(pa.large_string())))
        runs = texts.flatten().dictionary_encode()
        ids = self.learn(runs.dictionary).take(runs.indices)
        bounds = ids.offsets.to_numpy()[texts.offsets.to_numpy() - texts.offsets[0].as_py()]
        ids = ids.flatten().to_numpy()
        for begin, end in zip(bounds, bounds[1:]):
            yield ids[begin:end].tobytes()

    def decode(self, ids: bytes) -> str:
        """Text of such ids, special tokens included."""
        return self.tokenizer.decode(memoryview(ids).cast("I").tolist(), skip_special_tokens=False)

    def _fold(self, texts: pa.Array) -> pa.Array:
        """Lower-case A-Z and part words from the signs after them, as the tokenizer does, so that fewer runs differ."""
        lower = pc.ascii_lower(texts)
        folded = pc.replace_substring_regex(lower, AFTER_WORD, r"\1 \2\3")
        for token in self.special_ids:
            folded = pc.if_else(pc.match_substring(lower, token.lower()), texts, folded)
        return folded


@lru_cache(maxsize=1)
def run_encoder(path: str) -> RunEncoder:
    """The encoder of this Python worker."""
    return RunEncoder(path)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digests(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(path)
        for batch in batches:
            for at, column in text_slices(batch.column(1), ENCODED_BYTES, ENCODED_BYTES):
                rows = [
                    (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                    for ids in encoder.encode(column)
                ]
                yield pa.record_batch([batch.column(0).slice(at, len(column)), *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _ids(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(path)
        for batch in batches:
            for at, column in text_slices(batch.column(1), ENCODED_BYTES, ENCODED_BYTES):
                rows = [(memoryview(ids).cast("I").tolist(), encoder.decode(ids)) for ids in encoder.encode(column)]
                ids, decoded = zip(*rows)
                yield pa.record_batch([batch.column(0).slice(at, len(column)), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded)], ["doc_id", "ids", "decoded"])

    return run


def encode_documents(texts: DataFrame, path: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the text ``decoded`` from them, for every row of ``texts``.

    ``path`` names a tokenizer file with word ends that drops white space and has no decoder, so
    decoding joins tokens by blanks.  A null text has no tokens.
    """
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(_ids(path), "doc_id long, ids array<int>, decoded string")


def encoding_digests(texts: DataFrame, path: str) -> DataFrame:
    """As :func:`encode_documents`, with the token count and SHA-256 digests in place of the arrays and texts."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(_digests(path), schema)
