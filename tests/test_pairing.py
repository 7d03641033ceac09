"""Pairs of items of one group, and neighbour sets compared in portions."""

import itertools
import random

import numpy as np
import pytest

from skein.operators import  similarity


def _random_ratings():
    rng = random.Random(5)
    return sorted({(u, int(300 * rng.random() ** 2)) for u in range(400) for _ in range(12)})


def _by_hand(rows):
    baskets, lower, raters = {}, {}, {}
    for user, item in rows:
        baskets.setdefault(user, set()).add(item)
    for items in baskets.values():
        for b, a in itertools.combinations(sorted(items), 2):
            lower.setdefault(a, set()).add(b)
            raters[a, b] = raters.get((a, b), 0) + 1
    none = set()
    return {(a, b): (len(lower[a] & lower.get(b, none)) / len(lower[a] | lower.get(b, none)), n) for (a, b), n in raters.items()}


def _dealt(monkeypatch, module):
    """What ``module`` deals by the number of rows: the keys."""
    keys = []
    monkeypatch.setattr(module, "dealt", lambda rows, count, *by: keys.append(by) or rows.repartition(3, *by))
    return keys


def test_cosine_sums_are_dealt_by_the_number_of_ratings(spark, monkeypatch):
    keys = _dealt(monkeypatch, similarity)
    df = spark.createDataFrame([(1, 1, 3), (1, 1, None), (1, 2, 4), (1, 2, 5), (2, 1, 2), (2, 2, None), (2, 3, 1), (3, 3, 5)],
                               "user_id long, item_id long, rating int")
    every = {(r.item1, r.item2): (r.score, r.n_pairs) for r in similarity.item_cosine(df).collect()}
    assert keys == [("user_id",)]
    for anchor in (1, 2, 3):
        got = {r.item_id: (pytest.approx(r.score), r.n_pairs) for r in similarity.anchor_cosine(df, anchor).collect()}
        assert got == {a + b - anchor: v for (a, b), v in every.items() if anchor in (a, b)}
    # The anchor's ratings and all others, each time: a join of rows that are not dealt grows with the table.
    assert len(keys) == 1 + 2 * 3
