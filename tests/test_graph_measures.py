"""Influence and triangles against plain versions on small made-up graphs."""

from itertools import combinations

import numpy as np
import pytest

from skein.operators import influence


def exact_influence(edges, ids, damping=0.85):
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    passed = np.zeros((n, n))
    for a, b in edges:
        passed[at[b], at[a]] += 1
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.maximum(sent, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n)), strict=True))


def graph_with_hub(seed, n=60, m=150):
    """Random edges with repeats and self-edges, a hub that half of all know, and dead ends."""
    rng = np.random.default_rng(seed)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n - 10, (m, 2)) + [0, 5]]
    return edges + edges[:9] + [(i, 0) for i in range(0, n - 10, 2)] + [(0, n - 1), (3, 3)]


@pytest.mark.parametrize("edges", [graph_with_hub(1), graph_with_hub(2), [(1, 2), (2, 1)], [(1, 1)], [(1, 2)]])
def test_influence_is_within_a_thousandth(spark, edges):
    ids = sorted({v for e in edges for v in e} | {999})
    got = influence.influence(spark.createDataFrame(edges, "src long, dst long"),
                              spark.createDataFrame([(i,) for i in ids * 2], "id long"))
    assert {r.id: r.influence for r in got.collect()} == pytest.approx(exact_influence(edges, ids), rel=1e-3)


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_over_many_blocks(spark, seed):
    edges = graph_with_hub(seed)
    ids = sorted({v for e in edges for v in e} | {999})
    got = influence.influence(spark.createDataFrame(edges, "src long, dst long"),
                              spark.createDataFrame([(i,) for i in ids], "id long"), block_size=9)
    assert {r.id: r.influence for r in got.collect()} == pytest.approx(exact_influence(edges, ids), rel=1e-3)


def test_steps_read_packed_edges(spark, monkeypatch):
    # A step must not handle edges one by one: 20,000 edges among two blocks are at most four rows.
    cut = []
    monkeypatch.setattr(influence, "cut_lineage", lambda df: cut.append(df.localCheckpoint()) or cut[-1])
    edges = spark.range(20000).selectExpr("id % 100 AS src", "id * 7 % 90 AS dst")
    influence.influence(edges, spark.range(100), block_size=50)
    assert all(df.count() <= 4 for df in cut if "id" not in df.columns)
    assert sum(df.count() for df in cut) < 500


def test_no_vertices_no_influence(spark):
    nothing = spark.createDataFrame([], "src long, dst long")
    assert influence.influence(nothing, nothing.selectExpr("src AS id")).collect() == []
