"""Exact vector search and connected groups against plain versions."""

from __future__ import annotations

import numpy as np

from eventlens.llm.components import connected_components
from eventlens.llm.vectors import nearest_vectors


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(-3, 4, (900, 6))  # small numbers, so many scores tie
    points[300:600] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, []), (2002, [1, None, 1, 1, 1, 1]), (2003, [5, 5]), (None, [1] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id > 1000"), 20).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 900, 50))
    for q, found in got.items():
        scores = points @ points[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:20]
        assert [found[k] for k in range(1, 21)] == [(i, -s) for s, i in best]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (260, 141), (260, 142), (260, 142)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260)]}, **{i: 141 for i in (141, 142, 260)}}
    assert connected_components(links.limit(0)).count() == 0
