"""Near-duplicate texts by their shared runs of words.

Each text is the set of its distinct word runs (shingles), and gets a MinHash
signature. Texts are posted under their signature's coordinate-value pairs, rarest
first; two similar texts must meet in that prefix. Colliding pairs whose
signatures agree often enough are compared on their full sets.

Texts with equal sets are handled as one class, and every class is first compared
only with the most typical member of each posting list. What these links connect needs no more comparing, so a large group costs a
few comparisons a text. Members that a list still holds in different groups are all
compared: pair by pair in short lists, and part by part in long ones, which are cut in
parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.tables import stored, text_slices
from eventlens.llm.words import mix, run_hashes, sequence_hashes, split_words

POSTED = 32  # coordinates that texts are posted under
SKETCHED = 256  # coordinates, a byte each, that pairs are judged by
SHORT_LIST = 32  # members up to which a posting list is joined pair by pair
PART_BYTES = 1 << 21  # in each part of a longer list, on average
_SIGMAS = 5  # chance of a match being overlooked: below one in a million
_FACTORS = mix(np.arange(1, SKETCHED + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, SKETCHED + 1001, dtype=np.uint64))


def _least_matches(similarity: float, of: int) -> int:
    """Coordinates that two texts of this similarity agree on, but for rare bad luck."""
    spread = (similarity * (1 - similarity) * of) ** 0.5
    return max(1, int(similarity * of - _SIGMAS * spread))


def _shingles(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's begin."""
    words = split_words(texts, lower=True)
    hashes, at = run_hashes(words, k)
    first = np.searchsorted(at, words.first)
    short = np.where((words.counts() > 0) & (words.counts() < k))[0]
    whole = dict(zip(short.tolist(), sequence_hashes(words, short), strict=True))
    sets = [
        np.array([whole[i]], np.uint64) if i in whole else np.unique(hashes[first[i] : first[i + 1]])
        for i in range(len(texts))
    ]
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), begins


def _signatures(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            hashes, begins = _shingles(batch["text"], k)
            size = np.diff(begins)
            some = np.flatnonzero(size)
            key = np.zeros((2, len(size)), np.int64)
            least = np.zeros((len(size), SKETCHED), np.uint64)
            if len(some):
                at = begins[:-1][some]
                for row, values in enumerate((hashes, mix(hashes ^ _SHIFTS[0]))):
                    key[row, some] = np.add.reduceat(values, at).view(np.int64)
                for i in range(SKETCHED):
                    least[some, i] = np.minimum.reduceat((hashes ^ _SHIFTS[i]) * _FACTORS[i], at)
                least = mix(least)
            posted = (least[:, :POSTED] << np.uint64(6)) | np.arange(POSTED, dtype=np.uint64)
            ends = np.arange(0, posted.size + 1, POSTED, dtype=np.int32)
            sketch = (least >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(size),
                    pa.array(key[0]),
                    pa.array(key[1]),
                    pa.ListArray.from_arrays(ends, pa.array(posted.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                names=["doc_id", "n", "key1", "key2", "posted", "sketch"],
            )

    return run


def _sets(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            hashes, begins = _shingles(batch["text"], k)
            sets = [hashes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def _agreeing(matches: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, SKETCHED) for c in ("sketch_a", "sketch_b"))
                keep = (a == b).sum(axis=1) >= matches
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _are_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _similar(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ((np.frombuffer(s.as_py(), np.uint64) for s in pair) for pair in zip(batch["shingles_a"], batch["shingles_b"], strict=True))
            keep = [_are_similar(x, y, percent) for x, y in sets]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


class _Part:
    """Members of a posting list, one array for each property."""

    def __init__(self, rows: pa.Table):
        self.id, self.group, self.n, self.coordinates = (rows[c].to_numpy() for c in ("id", "group", "n", "coordinates"))
        self.posted = np.array(rows["posted"].to_pylist(), np.int64).reshape(-1, POSTED)
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCHED)
        self.sketch = np.ascontiguousarray(sketches.T)
        self.shingles = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]


def _links_between(x: _Part, y: _Part, coordinate: int, matches: int, percent: int) -> Iterator[tuple[int, int]]:
    """A link for every two groups that have one between these parts of a posting list.

    Two texts may share several lists. They are compared in that of their first shared coordinate.
    """
    same = np.zeros((len(x.id), len(y.id)), np.uint16)
    for a, b in zip(x.sketch, y.sketch, strict=True):
        same += a[:, None] == b
    sized = 100 * np.minimum(x.n[:, None], y.n) >= percent * np.maximum(x.n[:, None], y.n)
    near = (same >= matches) & sized & (x.group[:, None] != y.group)
    linked = set()
    for i in np.flatnonzero(near.any(axis=1)):
        others = np.flatnonzero(near[i])
        both = (x.coordinates[i] & y.coordinates[others])[:, None] >> np.arange(POSTED) & 1
        shared = (x.posted[i] == y.posted[others]) & (both > 0)
        for j in others[shared.argmax(axis=1) == coordinate]:
            groups = (x.group[i], y.group[j])
            if groups not in linked and _are_similar(x.shingles[i], y.shingles[j], percent):
                linked.add(groups)
                yield x.id[i], y.id[j]


def _similar_across(matches: int, percent: int):
    def run(members: pa.Table) -> pa.Table:
        coordinate = members["value"][0].as_py() % 64
        x, y = (_Part(members.filter(pa.compute.equal(members["apart"], side))) for side in (True, False))
        links = np.array(list(_links_between(x, y, coordinate, matches, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group texts that are linked by similar sets of ``words``-word shingles.

    Texts are lower-cased (A-Z) and cut at ASCII white space. Two are linked if
    their sets' intersection is at least ``percent`` hundredths of their union. A
    text of fewer words is one shingle; null and empty texts are linked with nothing.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to)
    and kept, true for one row's doc_id in every component. Rows that repeat a doc_id
    count as one node; a row without doc_id takes the component of equal texts, if any.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(
        texts.mapInArrow(
            _signatures(words), "doc_id long, n long, key1 long, key2 long, posted array<long>, sketch binary"
        ),
        "signatures",
    )
    classes = stored(
        signed.where("n > 0 and doc_id is not null")
        .groupBy("key1", "key2")
        .agg(F.min_by(F.struct("doc_id", "n", "posted", "sketch"), "doc_id").alias("x"))
        .select("key1", "key2", F.col("x.doc_id").alias("id"), "x.n", "x.posted", "x.sketch"),
        "classes",
    )

    postings = classes.select("id", F.explode("posted").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    prefix = POSTED - _least_matches(percent / 100, POSTED) + 1
    shared = postings.join(common, "value").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("members", "value"))).alias("by_rarity"),
        F.sum(F.log2("members")).alias("typical"),
    )
    # Values that no other text has come first in the order, but lead to no pair.
    to_post = F.greatest(F.lit(0), F.size("by_rarity") - (POSTED - prefix))
    chosen = F.slice("by_rarity", F.lit(1), to_post)
    bits = F.transform(chosen, lambda x: F.pow(F.lit(2), x.value.bitwiseAND(F.lit(63))).cast("long"))
    posted = stored(
        shared.select("id", "typical", F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a + b).alias("coordinates"), F.explode(chosen).alias("x"))
        .select("id", "typical", "coordinates", "x.members", "x.value"),
        "postings",
    )

    matches = _least_matches(percent / 100, SKETCHED)

    def judged(candidates: DataFrame) -> DataFrame:
        sized = _with_both(candidates, classes, "n", "sketch").where(
            100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        )
        return sized.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_agreeing(matches), "a long, b long")

    def sets(ids: DataFrame) -> DataFrame:
        return texts.join(ids.toDF("doc_id").distinct(), "doc_id").mapInArrow(_sets(words), "id long, shingles binary")

    def linked(candidates: DataFrame) -> DataFrame:
        candidates = stored(candidates, "pairs")
        named = sets(candidates.select("a").union(candidates.select("b")))
        return _with_both(candidates, named, "shingles").select("a", "b", "shingles_a", "shingles_b").mapInArrow(
            _similar(percent), "a long, b long"
        )

    hubs = posted.groupBy("value").agg(F.max(F.struct("typical", "id")).alias("hub")).select("value", "hub")
    met = posted.join(hubs, "value").select("id", F.col("hub.id").alias("hub")).where("id <> hub")
    first = stored(linked(judged(met.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())), "links")
    groups = connected_components(first)

    grouped = posted.join(groups, F.col("id") == F.col("node"), "left").select(
        "value", "members", "coordinates", "id", F.coalesce("component", "id").alias("group")
    )
    short, other = grouped.where(F.col("members") <= SHORT_LIST), grouped.select("value", F.col("id").alias("b"), F.col("group").alias("other"))
    near = judged(short.join(other, "value").where("id < b and group <> other").select(F.col("id").alias("a"), "b").distinct())

    # In a long list, the members outside its largest group are compared with all members.
    long = grouped.where(F.col("members") > SHORT_LIST).join(classes.select("id", "n", "posted", "sketch"), "id")
    size = F.sum(8 * F.col("n") + 8 * POSTED + SKETCHED)
    largest = (
        long.groupBy("value", "group").agg(F.count("*").alias("size"), size.alias("bytes"))
        .groupBy("value").agg(F.max(F.struct("size", "group", "bytes")).alias("largest"), F.sum("bytes").alias("bytes"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select(
            "value",
            F.col("largest.group").alias("largest"),
            F.ceil((F.col("bytes") - F.col("largest.bytes")) / PART_BYTES).alias("parts_apart"),
            F.ceil(F.col("bytes") / PART_BYTES).alias("parts"),
        )
    )
    unlinked = stored(long.join(largest, "value"), "long-lists")
    members = unlinked.join(sets(unlinked.select("id")), "id")

    def side(rows: DataFrame, apart: bool, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        """Rows by the part that they are in, once for every part of the other side."""
        return rows.select(
            "value", "id", "group", "n", "coordinates", "posted", "sketch", "shingles", F.lit(apart).alias("apart"),
            F.pmod(F.xxhash64("id"), own_parts).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_parts) - 1)).alias(other),
        )

    outside = side(members.where(F.col("group") != F.col("largest")), True, "x", "parts_apart", "y", "parts")
    every = side(members, False, "y", "parts", "x", "parts_apart")
    far = outside.unionByName(every).groupBy("value", "x", "y").applyInArrow(
        _similar_across(matches, percent), "a long, b long"
    )
    second = linked(near).union(far)
    groups = connected_components(first.union(second))

    named = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "key1", "key2", F.coalesce("component", "id").alias("group")
    )
    component = F.when(F.col("n") > 0, F.coalesce("group", "doc_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n", "key1", "key2").join(named, ["key1", "key2"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )
