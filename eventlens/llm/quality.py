"""Scoring text quality with boosted trees over document statistics.

Statistics of whole texts are computed in the tasks. A bounded sample of labelled
ones trains histogram gradient-boosted trees: values are cut into bins once, and
every split is chosen from sums of gradients per bin. The trees are complete, so a
model is three arrays, and scoring walks all rows down a tree level by level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventlens.llm.tables import text_slices
from eventlens.llm.words import split_words, text_buffer

#: Kinds of bytes whose shares describe a text.
KINDS = ["other", "lower", "upper", "digit", "space", "newline", "stop", "bracket", "pipe", "shout", "symbol", "non_ascii"]
KIND_OF = np.zeros(256, np.uint8)
for _kind, _bytes in {
    "lower": range(0x61, 0x7B), "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "space": b" \t",
    "newline": b"\r\n", "stop": b".,;:'\"-", "bracket": b"()[]{}<>", "pipe": b"|/\\", "shout": b"!?",
    "symbol": b"#$%&*+=@^_`~", "non_ascii": range(0x80, 0x100),
}.items():
    KIND_OF[list(_bytes)] = KINDS.index(_kind)

STATISTICS = [*KINDS, "log_bytes", "log_words", "bytes_per_word", "words_per_line", "longest_word", "distinct_words", "commonest_word", "repeated_pairs"]


def _distinct(values: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different values each text has, and how often its commonest stands."""
    ranked = np.sort((text.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)])
    times = np.diff(np.append(first, len(ranked)))
    owner = (ranked[first] >> np.uint64(44)).astype(np.int64)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner, times)
    return np.bincount(owner, minlength=texts), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; zeros for null and empty texts."""
    data, at = text_buffer(texts)
    size, n = np.diff(at), len(at) - 1
    kinds = np.bincount(np.repeat(np.arange(n) * len(KINDS), size) + KIND_OF[data], minlength=n * len(KINDS)).reshape(n, -1)
    words = split_words(texts)
    count, owner = words.counts(), words.text_of()
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner, words.end - words.start)
    distinct, most = _distinct(words.hashes, owner, n)
    pairs = (words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[owner[1:] == owner[:-1]]
    different_pairs, _ = _distinct(pairs, owner[1:][owner[1:] == owner[:-1]], n)
    some = np.maximum(count, 1)
    return np.column_stack(
        [
            kinds / np.maximum(size, 1)[:, None],
            np.log1p(size),
            np.log1p(count),
            size / some,
            count / (kinds[:, KINDS.index("newline")] + 1),
            longest,
            distinct / some,
            most / some,
            1 - different_pairs / np.maximum(count - 1, 1) * (count > 1),
        ]
    ).astype(np.float32)


class BoostedTrees:
    """Complete binary trees; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, feature: np.ndarray, above: np.ndarray, value: np.ndarray, base: float):
        self.feature, self.above, self.value, self.base = feature, above, value, base

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, above, value in zip(self.feature, self.above, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[every, feature[node]] > above[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0
) -> BoostedTrees:
    """Fit boosted trees to labels 0 and 1. With no rows, every score is 0.5."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, rows.shape[1]
    feature, above = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    value = np.zeros((trees, inner + 1))
    if not len(rows):
        return BoostedTrees(feature, above, value, base)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)])
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            start, nodes = 2**level - 1, 2**level
            place = (node - start) * bins
            sums = np.stack(
                [[np.bincount(place + b, x, nodes * bins).reshape(nodes, bins) for b in binned] for x in (gradient, weight)]
            ).cumsum(axis=3)
            left, whole = sums[..., :-1], sums[..., -1:]
            gain = sum(sign * x[0] ** 2 / (x[1] + ridge) for sign, x in ((1, left), (1, whole - left), (-1, whole)))
            gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            f, cut = np.divmod(best, bins - 1)
            good = gain[np.arange(nodes), best] > 1e-6
            feature[t, start : start + nodes] = f
            above[t, start : start + nodes] = np.where(good, cuts[cut, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > above[t, node])
        leaf = node - inner
        g, w = (np.bincount(leaf, x, inner + 1) for x in (gradient, weight))
        value[t] = rate * g / (w + ridge)
        total += value[t][leaf]
    return BoostedTrees(feature, above, value, base)


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        rows = text_statistics(batch["text"])
        ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], names=["label", "statistics"]
        )


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> BoostedTrees:
    """Learn from labels (doc_id, quality 0 or 1) of ``docs``, from at most ``most_rows`` of them.

    The rows are an even sample by the hash of their doc_id; their texts are read whole.
    """
    sample = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most_rows)
    )
    # The sample is a few hundred kB whatever the corpus holds.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = known.select("text", "label").mapInArrow(_statistics, "label int, statistics array<float>").toArrow()
    statistics = rows["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    order = np.lexsort((*statistics.T, rows["label"].to_numpy()))  # the model doesn't depend on the rows' order
    return train_trees(statistics[order], rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """All columns of ``docs`` and ``score``, 0 to 1: how likely each text is a good one.

    Null and empty texts are scored by statistics of zero. Reads the column text; a
    column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    docs = docs.drop("score")
    fields = StructType([*docs.schema, StructField("score", DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = BoostedTrees(**shared.value)
        for batch in text_slices(batches, "text"):
            scores = pa.array(trees.score(text_statistics(batch["text"])))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, fields)
