"""Removing passages that stand more than once in a corpus.

Seed and extend: winnowed anchors find places that may repeat. Anchors that
occur once are done with. Around the others the match is extended in both
directions: first whole stretches between repeated anchors are compared by hash, then,
where a stretch is not repeated as a whole, every single window. What is left is
the union of all repeated windows, that is all maximal repeats of at least
``window`` words. Only hashes with their places are shuffled, never pairs of
occurrences, so a passage shared by a million documents costs a million rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import row_key, text_slices
from eventlens.llm.words import Anchors, Words, mix, range_hashes, run_hashes, split_words, winnow

RUN = 8  # words of an anchor


def _anchors(batch: pa.RecordBatch, window: int) -> tuple[Words, Anchors]:
    words = split_words(batch["text"])
    return words, winnow(words, min(RUN, window), window - min(RUN, window) + 1)


def _stretches(words: Words, anchors: Anchors, repeats: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From each anchor to the end of a later one, long enough to hold all windows up to the next anchor.

    Where they end depends on the words alone, so copies have equal stretches. Those with an
    anchor that does not repeat can't repeat either and are left out.
    Returns the anchors they start at, their lengths and their hashes.
    """
    k = min(RUN, window)
    least = 2 * window - k + 1  # neighbouring anchors are at most window - k + 1 words apart
    last = np.searchsorted(anchors.at, anchors.at + least - k)
    text_end = np.repeat(words.first[1:], words.counts())
    ok = last < len(anchors.at)
    ok[ok] &= anchors.at[last[ok]] + k <= text_end[anchors.at[ok]]
    first = np.flatnonzero(ok)
    last = last[ok]
    single = np.concatenate([[0], np.cumsum(~repeats)])
    whole = single[last + 1] == single[first]
    first, last = first[whole], last[whole]
    length = anchors.at[last] + k - anchors.at[first]
    hashes = range_hashes(words.hashes, anchors.at[first], anchors.at[first] + length)
    return first, length, mix(hashes + length.astype(np.uint64))


def _rows(words: Words, keys: np.ndarray, at: np.ndarray, hashes: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(words.first, at, "right") - 1
    return pa.RecordBatch.from_arrays(
        [
            pa.array(hashes.view(np.int64)),
            pa.array(keys[text]),
            pa.array((at - words.first[text]).astype(np.int32)),
            pa.array(length.astype(np.int32)),
        ],
        names=["hash", "key", "at", "length"],
    )


PLACES = "hash long, key long, at int, length int"


def _seeds(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys = batch["key"].to_numpy(zero_copy_only=False)
            words, anchors = _anchors(batch, window)
            yield _rows(words, keys, anchors.at, anchors.hashes, np.zeros(len(anchors.at)))

    return run


def _marks(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places found so far: word numbers in the batch, lengths, and if each is the first of its equals."""
    found = batch["found"]
    values = found.flatten()
    count = pa.compute.list_value_length(found).fill_null(0).to_numpy(zero_copy_only=False)
    at = values.field("at").to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], count)
    return at, *(values.field(x).to_numpy(zero_copy_only=False) for x in ("length", "first"))


def _stretches_to_test(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, anchors = _anchors(batch, window)
            seeds = np.zeros(len(words.hashes), bool)
            seeds[_marks(batch, words)[0]] = True
            first, length, hashes = _stretches(words, anchors, seeds[anchors.at], window)
            yield _rows(words, batch["key"].to_numpy(zero_copy_only=False), anchors.at[first], hashes, length)

    return run


def _covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """True for each of ``n`` places in some [start, end)."""
    change = np.bincount(start, minlength=n + 1)[: n + 1] - np.bincount(end, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def _windows_to_test(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, anchors = _anchors(batch, window)
            at, length, first = _marks(batch, words)
            n = len(words.hashes)
            seeds = np.zeros(n + 1, bool)
            seeds[at[length == 0]] = True
            whole = length > 0
            last = at + length - window + 1
            # Windows in a repeated stretch are known to repeat. One copy of each
            # stretch still reports them, so that single windows elsewhere find them.
            known = _covered(n, at[whole], last[whole])
            report = _covered(n, at[whole & first], last[whole & first])
            test = seeds[anchors.span_anchor] & (~known | report)[anchors.span_start]
            start = anchors.span_start[test]
            hashes, every = run_hashes(words, window)
            hashes = hashes[np.searchsorted(every, start)]
            yield _rows(words, batch["key"].to_numpy(zero_copy_only=False), start, hashes, np.full(len(start), window))

    return run


def _kept_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = split_words(batch["text"])
        at, length, _ = _marks(batch, words)
        n = len(words.hashes)
        gone = _covered(n, at[length > 0], (at + length)[length > 0])
        text = words.text_of()
        keep = np.flatnonzero(~gone)
        # Copy the kept words' bytes, each followed by one space but for a text's last.
        data = np.append(words.data, np.uint8(0x20))
        copy = np.zeros(len(data), bool)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.start[keep]] += 1
        np.subtract.at(inside, words.end[keep], 1)
        copy[:] = np.cumsum(inside[:-1]) > 0
        more = np.flatnonzero(text[keep][1:] == text[keep][:-1])
        data[words.end[keep[more]]] = 0x20
        copy[words.end[keep[more]]] = True
        left = np.bincount(text[keep], minlength=batch.num_rows)
        size = np.bincount(text[keep], (words.end - words.start)[keep], minlength=batch.num_rows).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size + np.maximum(left - 1, 0))])
        kept = pa.LargeStringArray.from_buffers(
            batch.num_rows, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[copy].tobytes())
        )
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(words.counts()), pa.array(words.counts() - left), kept.cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def _repeated(places: DataFrame, name_first: bool) -> DataFrame:
    """Places whose hash stands at two places or more, gathered by document.

    With ``name_first``, one place of every repeated stretch is marked.
    """
    place = F.xxhash64("key", "at")
    least = F.min(place) if name_first else F.lit(None).cast("long")
    repeats = places.groupBy("hash").agg(F.count("*").alias("n"), least.alias("least")).where("n > 1").drop("n")
    first = F.coalesce(place == F.col("least"), F.lit(False)).alias("first")
    return places.join(repeats, "hash").groupBy("key").agg(F.collect_list(F.struct("at", "length", first)).alias("found"))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words found elsewhere too.

    Words are what stands between ASCII white space. "Elsewhere" includes the same
    text; all copies of a passage go, and runs are judged on the input. Returns
    doc_id, n_words, n_removed and text, the kept words joined by one space. A null
    or empty text has no words and gives an empty text. Rows that repeat a doc_id
    are documents of their own.
    """
    texts = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    seeds = texts.select("key", "text").mapInArrow(_seeds(window), PLACES)
    seeded = texts.join(_repeated(seeds, name_first=False), "key", "left")
    # All columns of ``seeded`` and ``around``, so that Spark uses the shuffled texts again.
    stretches = seeded.where("found is not null").mapInArrow(_stretches_to_test(window), PLACES)
    whole = _repeated(stretches, name_first=True).withColumnRenamed("found", "whole")
    around = seeded.join(whole, "key", "left").select(
        "doc_id", "text", "key", F.concat("found", F.coalesce("whole", F.array())).alias("found")
    )
    tested = around.where("found is not null").mapInArrow(_windows_to_test(window), PLACES)
    single = _repeated(tested, name_first=False).withColumnRenamed("found", "single")
    found = F.concat(
        F.filter(F.coalesce("found", F.array()), lambda x: x["length"] > 0),
        F.coalesce("single", F.array()),
    )
    return (
        around.join(single, "key", "left")
        .select("doc_id", "text", found.alias("found"))
        .mapInArrow(_kept_words, "doc_id long, n_words long, n_removed long, text string")
    )
