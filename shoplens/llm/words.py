"""Words and word n-grams of whole Arrow columns as 64-bit hashes, without a Python call per word.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return.  Hashes depend on the text only, so they agree between tasks and runs.  Equal
hashes stand for equal words: with 64 bits, a false match within one comparison of two texts has
a chance of about their word counts' product over 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once, in about 40 times their memory; a single longer text is still taken whole.
SLICE_BYTES = 1 << 18
#: Texts in a slice at most, so that a text's number fits into the top bits of a sort key.
SLICE_ROWS = 1 << 10

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


_BYTES = np.arange(256, dtype=np.uint64)
_EXACT = mix(_BYTES + np.uint64(1))
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_FOLDED = _EXACT[np.where(_UPPER, _BYTES + np.uint64(32), _BYTES).astype(np.int64)]
_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_READY = {b: _powers(b, SLICE_BYTES + 1) for b in (_BASE, pow(_BASE, -1, 1 << 64))}


def powers(base: int, n: int) -> np.ndarray:
    ready = _READY[base]
    return ready[:n] if n <= len(ready) else _powers(base, n)


@dataclass
class Words:
    """The words of several texts in order: text number, byte range and hash of each word.

    ``sums`` are running totals from which the hash of any byte range follows.
    """

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def range_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges."""
        back = powers(pow(_BASE, -1, 1 << 64), len(self.data) + 1)[start]
        return mix((self.sums[end] - self.sums[start]) * back + (end - start).astype(np.uint64))

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.text, minlength=len(self.offsets) - 1)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about ``limit`` bytes and at most ``rows`` rows, with the row where each begins."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(column):
        before = sizes[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(sizes, before + limit, "right")))
        stop = min(stop, begin + rows)
        yield begin, column.slice(begin, stop - begin)
        begin = stop


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_binary column and the offsets of its rows in them."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, fold_case: bool = True, breaks: np.ndarray | None = None) -> Words:
    """All words of a large_binary column; ``fold_case`` hashes A-Z as a-z.

    ``breaks`` replaces the rows by other byte offsets (first 0, last the size) that part texts,
    such as line starts.
    """
    data, offsets = raw_bytes(column)
    offsets = offsets if breaks is None else breaks
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(data, offsets, none, none, none, none.astype(np.uint64), np.zeros(1, np.uint64))
    space = _SPACE[data]
    opens, closes = np.empty(n, bool), np.empty(n, bool)
    opens[0], opens[1:] = True, space[:-1]
    closes[-1], closes[:-1] = True, space[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]
    opens[inner], closes[inner - 1] = True, True
    start, end = np.flatnonzero(~space & opens), np.flatnonzero(~space & closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * powers(_BASE, n), out=sums[1:])
    words = Words(data, offsets, np.searchsorted(offsets, start, "right") - 1, start, end, start, sums)
    words.hash = words.range_hash(start, end)
    return words


def _join_words(words: Words, first: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that begin at the given words."""
    total = np.full(len(first), n, np.uint64)
    for k in range(n):
        total = mix(total * np.uint64(_BASE) + words.hash[first + k])
    return total


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``n`` words that lies within one text."""
    count = max(len(words.hash) - n + 1, 0)
    first = np.flatnonzero(words.text[:count] == words.text[len(words.text) - count :])
    return first, _join_words(words, first, n)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every ``n``-word shingle, repeats included.

    A text of fewer than ``n`` words has its whole sequence as one shingle, one without words none.
    """
    counts = words.counts
    begin = np.cumsum(counts) - counts
    first, value = ngrams(words, n)
    texts, hashes = [words.text[first]], [value]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        texts.append(short)
        hashes.append(_join_words(words, begin[short], k))
    return np.concatenate(texts), np.concatenate(hashes)


def sort_within(text: np.ndarray, value: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order values of ``bits`` bits by text number, then by value."""
    if len(text) and int(text.max()) >> (64 - bits):
        order = np.lexsort((value, text))
        return text[order], value[order]
    key = np.sort((text.astype(np.uint64) << np.uint64(bits)) | value)
    return (key >> np.uint64(bits)).astype(np.int64), key & np.uint64((1 << bits) - 1)


def distinct(text: np.ndarray, value: np.ndarray, bits: int = 54) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, value) pairs in order; of the values the top ``bits`` bits count."""
    text, value = sort_within(text, value >> np.uint64(64 - bits), bits)
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def first_time(ids: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks each id where it comes first, if it is not in the sorted ``seen``; also returns ``seen`` with these ids."""
    own, first = np.unique(ids, return_index=True)
    place = np.searchsorted(seen, own)
    fresh = place == len(seen)
    fresh[~fresh] = seen[place[~fresh]] != own[~fresh]
    new = np.zeros(len(ids), bool)
    new[first[fresh]] = True
    return new, np.sort(np.concatenate([seen, own[fresh]]), kind="stable")
