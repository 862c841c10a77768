"""Exact nearest vectors by inner product, with a KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard is cut at medians of its
widest dimension into leaves with tight bounding boxes. A box bounds the score of
everything in it, so a query visits leaves best bound first and stops when the next
bound is below its kth score. A first search of one small sample gives every query a
kth score to start from, which all shards then share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import stored

SHARD = 8192  # vectors
LEAF = 256  # vectors
QUERIES = 1024  # in a block


def kd_order(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points in which leaves are neighbours, and where each leaf starts."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        part = todo.pop()
        if len(part) <= leaf:
            done.append(part)
            continue
        own = points[part]
        half = len(part) // 2
        split = np.argpartition(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], half)
        todo += [part[split[:half]], part[split[half:]]]
    return np.concatenate(done), np.concatenate([[0], np.cumsum([len(x) for x in done])])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of every row: highest score, then smallest id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_shard(
    queries: np.ndarray, query_ids: np.ndarray, at_least: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to k best points of a shard for each query, of those that score ``at_least``.

    Returns positions of queries, point ids and scores.
    """
    order, start = kd_order(points)
    points, ids = points[order], ids[order]
    low = np.minimum.reduceat(points, start[:-1])
    high = np.maximum.reduceat(points, start[:-1])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(visits.shape[1]):
        leaf = visits[active, turn]
        go = bounds[active, leaf] >= np.maximum(scores[active, -1], at_least[active])
        active, leaf = active[go], leaf[go]
        if not len(active):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[by_leaf], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            rows, box = active[by_leaf[a:b]], leaf[by_leaf[a]]
            inside = slice(start[box], start[box + 1])
            new = queries[rows] @ points[inside].T
            new[query_ids[rows][:, None] == ids[inside]] = -np.inf
            if new.shape[1] > 2 * k:  # ties at the kth place are settled by id, so keep them all
                kth = -np.partition(-new, k - 1, axis=1)[:, k - 1]
                keep = np.flatnonzero((new >= np.maximum(kth, scores[rows, -1])[:, None]).any(axis=0))
                new, own = new[:, keep], ids[inside][keep]
            else:
                own = ids[inside]
            both = np.concatenate([scores[rows], new], axis=1)
            scores[rows], found[rows] = _best(both, np.concatenate([found[rows], np.broadcast_to(own, new.shape)], axis=1), k)
    query, place = np.nonzero(np.isfinite(scores) & (scores >= at_least[:, None]))
    return query, found[query, place], scores[query, place]


def _parts(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Ids and vectors of a block, and all its fields."""
    fields = rows.values
    ids = fields.field("vec_id").to_numpy()
    return ids, fields.field("vector").flatten().to_numpy().reshape(len(ids), -1), fields


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, shard in zip(batch["queries"], batch["rows"], strict=True):
                query_ids, queries, fields = _parts(asked)
                ids, points, _ = _parts(shard)
                at_least = fields.field("at_least").to_numpy()
                query, found, scores = search_shard(queries, query_ids, at_least, points, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(found), pa.array(scores.astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def _blocks(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """Rows dealt evenly into blocks of about ``size`` by their id, each block one row."""
    count = rows.groupBy("width").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (
        rows.join(F.broadcast(count), "width")  # one row per vector length
        .groupBy("width", "blocks", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector", *columns)).alias("rows"))
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, exactly.

    Both tables have vec_id and vector, an array of whole numbers small enough that
    scores stay below 2**53. A query is not compared with rows of its own vec_id, nor
    with vectors of another length. Returns query_id, rank from 1, vec_id and score;
    ties go to the smaller vec_id, and fewer rows come back if there are fewer others.
    Null ids, null or empty vectors and vectors with null elements take no part.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
        rows = rows.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
        return rows.withColumn("width", F.size("vector"))

    asked = usable(queries)
    shards = stored(_blocks(usable(vectors), SHARD), "shards")
    schema = "query_id long, vec_id long, score long"

    def search(queries: DataFrame, shards: DataFrame) -> DataFrame:
        """Every block of queries in every shard: a task holds one of each at a time."""
        numbers = shards.groupBy("width").agg(F.collect_list("block").alias("block"))
        asked = _blocks(queries, QUERIES, "at_least").select("width", F.col("rows").alias("queries"))
        asked = asked.join(numbers, "width").withColumn("block", F.explode("block"))
        both = asked.join(shards.select("width", "block", "rows"), ["width", "block"])
        return both.select("queries", "rows").mapInArrow(_search(k), schema)

    first = search(asked.withColumn("at_least", F.lit(float("-inf"))), shards.where("block = 0"))
    kth = first.groupBy("query_id").agg(F.min("score").cast("double").alias("at_least"), F.count("*").alias("n")).where(F.col("n") >= k)
    started = asked.join(kth.select(F.col("query_id").alias("vec_id"), "at_least"), "vec_id", "left")
    found = search(started.fillna(float("-inf"), "at_least"), shards)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
