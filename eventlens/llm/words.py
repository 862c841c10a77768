"""Words of whole Arrow batches of texts, hashed with numpy.

Texts are cut on their UTF-8 bytes, so one pass over a batch's buffer finds the
words of all its texts at once. Every word gets a 64-bit hash of its bytes, and
runs of words get a hash of their words' hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_HASHED_AT_ONCE = 1 << 18  # bytes; keeps the temporary arrays in the CPU's cache

#: Bytes that belong to a word; all bytes of non-ASCII characters do.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_power_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _power_cache.get(base)
    if have is None or len(have) < n:
        have = _powers(base, max(n, _HASHED_AT_ONCE))
        if n <= 4 * _HASHED_AT_ONCE:
            _power_cache[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end) for each pair, equal wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return (sums[end] - sums[start]) * powers(_INVERSE, len(values) + 1)[start]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a batch. Text i has the words first[i] up to first[i + 1]."""

    data: np.ndarray  # bytes of all texts, lower-cased if asked for
    first: np.ndarray
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text's index for every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find the words of every text: the longest runs of ``word_bytes``.

    A null text has no words. ``lower`` turns A to Z into a to z and leaves all
    other characters alone.
    """
    data, at = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    # One byte more before each text keeps the last word of one text from
    # running into the first of the next.
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][np.diff(at) > 0]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + _HASHED_AT_ONCE, "right")))
        piece = data[start[a] : end[b - 1]].astype(np.uint64)
        piece += np.uint64(1)
        hashes[a:b] = range_hashes(piece, start[a:b] - start[a], end[a:b] - start[a])
        a = b
    return Words(data, np.searchsorted(start, at), start, end, mix(hashes))


def run_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within one text, and each run's first word."""
    n = len(words.hashes)
    if n < k:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(words.first[1:], words.counts())[: n - k + 1] - np.arange(n - k + 1)
    at = np.flatnonzero(left >= k)
    out = np.empty(len(at), np.uint64)
    step = _HASHED_AT_ONCE // 4
    for a in range(0, len(at), step):
        part = at[a : a + step]
        piece = words.hashes[part[0] : part[-1] + k]
        out[a : a + step] = range_hashes(piece, part - part[0], part - part[0] + k)
    return mix(out), at


def sequence_hashes(words: Words, texts: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each of these texts."""
    first, end = words.first[texts], words.first[texts + 1]
    out = [range_hashes(words.hashes[a:b], np.array([0]), np.array([b - a]))[0] for a, b in zip(first, end, strict=True)]
    return mix(np.array(out, np.uint64) + (end - first).astype(np.uint64))


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


@dataclass
class Anchors:
    """Winnowed runs: in every span of ``k + width - 1`` words, the run of ``k``
    words with the smallest hash (the last of equals) is an anchor."""

    span_start: np.ndarray  # first word of each span that lies within one text
    span_anchor: np.ndarray  # first word of that span's anchor
    at: np.ndarray  # first word of each anchor, once
    hashes: np.ndarray


def winnow(words: Words, k: int, width: int) -> Anchors:
    """Choose anchors so that equal spans, wherever they stand, share one."""
    none = np.zeros(0, np.int64)
    n = len(words.hashes)
    if n < k + width - 1:
        return Anchors(none, none, none, none.astype(np.uint64))
    runs = np.empty(n - k + 1, np.uint64)
    step = _HASHED_AT_ONCE // 4
    for a in range(0, len(runs), step):
        piece = words.hashes[a : a + step + k - 1]
        at = np.arange(len(piece) - k + 1)
        runs[a : a + step] = mix(range_hashes(piece, at, at + k))
    # A run's place in the low bits makes the smallest value name its own place.
    low = np.uint64((1 << max(20, len(runs).bit_length())) - 1)
    ranked = (runs & ~low) | (low - np.arange(len(runs), dtype=np.uint64))
    least = _running_min(ranked, width)
    left = np.repeat(words.first[1:], words.counts())[: len(least)] - np.arange(len(least))
    span_start = np.flatnonzero(left >= k + width - 1)
    span_anchor = (low - (least[span_start] & low)).astype(np.int64)
    chosen = np.zeros(n, bool)
    chosen[span_anchor] = True
    at = np.flatnonzero(chosen)
    return Anchors(span_start, span_anchor, at, runs[at])
