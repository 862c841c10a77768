"""Finding passages of benchmark items in a corpus.

Winnowing keeps, of every span of ``window`` words of a document, only the run of
words with the smallest hash. Joined to the runs of all items, these fingerprints
find every shared span of that length. Each hit names a diagonal (where the item
would start in the document), along which the two texts are then compared word by
word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import row_key, text_slices
from eventlens.llm.words import LETTER_OR_DIGIT, Words, run_hashes, split_words, winnow

RUN = 5  # words of a fingerprint


def _words(batch: pa.RecordBatch) -> Words:
    return split_words(batch["text"], LETTER_OR_DIGIT, lower=True)


def _placed(batch: pa.RecordBatch, words: Words, at: np.ndarray, hashes: np.ndarray, length: int) -> pa.RecordBatch:
    text = np.searchsorted(words.first, at, "right") - 1
    return pa.RecordBatch.from_arrays(
        [
            pa.array(hashes.view(np.int64) ^ length),
            batch["key"].take(pa.array(text)),
            pa.array((at - words.first[text]).astype(np.int32)),
        ],
        names=["hash", "key", "at"],
    )


def _item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = _words(batch)
        hashes = pa.ListArray.from_arrays(words.first.astype(np.int32), pa.array(words.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["item_id"], batch["key"], hashes], names=["item_id", "key", "words"])


def _item_runs(window: int):
    """Every run of an item; an item shorter than a window is one run as a whole."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = _words(batch)
            count = words.counts()
            for length in np.unique(np.minimum(count, window)):
                if length:
                    hashes, at = run_hashes(words, min(RUN, length) if length == window else length)
                    size = count[np.searchsorted(words.first, at, "right") - 1]
                    mine = size >= window if length == window else size == length
                    yield _placed(batch, words, at[mine], hashes[mine], length)

    return run


def _fingerprints(window: int, short: list[int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = _words(batch)
            k = min(RUN, window)
            anchors = winnow(words, k, window - k + 1)
            yield _placed(batch, words, anchors.at, anchors.hashes, window)
            for length in short:
                hashes, at = run_hashes(words, length)
                yield _placed(batch, words, at, hashes, length)

    return run


def _matching_windows(mine: np.ndarray, item: np.ndarray, window: int) -> np.ndarray:
    """Marks the words of equal runs that are at least ``window`` long."""
    same = np.concatenate([[0], mine == item, [0]]).astype(np.int8)
    turns = np.flatnonzero(np.diff(same))
    hit = np.zeros(len(mine), bool)
    for a, b in zip(turns[::2], turns[1::2], strict=True):
        hit[a:b] = b - a >= window
    return hit


def _hits(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = _words(batch)
            hit = np.zeros(len(words.hashes), bool)
            found: list[list[int]] = []
            for i, candidates in enumerate(batch["candidates"]):
                own = words.hashes[words.first[i] : words.first[i + 1]].view(np.int64)
                items = set()
                for c in candidates.as_py() or []:
                    item = np.array(c["words"], np.int64)
                    for start in c["starts"]:
                        a, b = max(start, 0), min(start + len(item), len(own))
                        marks = _matching_windows(own[a:b], item[a - start : b - start], min(window, len(item)))
                        if marks.any():
                            hit[words.first[i] + a : words.first[i] + b] |= marks
                            items.add(c["item_id"])
                found.append(sorted(items, key=lambda x: (x is None, x)))
            before = np.concatenate([[0], np.cumsum(hit)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(words.counts()),
                    pa.array(before[words.first[1:]] - before[words.first[:-1]]),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_words", "n_hit", "items"],
            )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Count each document's words that lie in ``window`` words shared with an item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    An item of fewer words than a window must occur as a whole; items without words
    never occur. Returns doc_id, n_words, n_hit and items, the sorted distinct
    item_ids that were found. Null texts have no words. Repeated items count once, and
    rows that repeat a doc_id are documents of their own.
    """
    items = benchmark.select("item_id", "text").distinct().withColumn("key", row_key("item_id", "text"))
    item_words = items.mapInArrow(_item_words, "item_id long, key long, words array<long>")
    lengths = item_words.select(F.size("words").alias("n")).where(f"n > 0 and n < {window}").distinct()
    short = sorted(r.n for r in lengths.collect())  # fewer than ``window`` numbers
    schema = "hash long, key long, at int"
    runs = items.select("key", "text").mapInArrow(_item_runs(window), schema)
    texts = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    marks = texts.select("key", "text").mapInArrow(_fingerprints(window, short), schema)
    starts = (
        marks.join(runs.select("hash", F.col("key").alias("item"), F.col("at").alias("item_at")), "hash")
        .groupBy("key", "item")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("starts"))
    )
    candidates = (
        starts.join(item_words.withColumnRenamed("key", "item"), "item")
        .groupBy("key")
        .agg(F.collect_list(F.struct("item_id", "words", "starts")).alias("candidates"))
    )
    return (
        texts.join(candidates, "key", "left")
        .select("doc_id", "text", "candidates")
        .mapInArrow(_hits(window), "doc_id long, n_words long, n_hit long, items array<long>")
    )
