"""Approximate jobs checked against exact answers and their stated bounds."""

import os

import pytest
from pyspark.sql import functions as F

from skein.plans import book, ratings


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_top_items(spark, sf):
    r = ratings.ratings(spark, sf, ["item_id"])
    n = r.count()
    exact = {x.item_id: x.n for x in r.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    kth = sorted(exact.values(), reverse=True)[9]
    got = ratings.approx_top_items(spark, sf).collect()
    assert len(got) == 10
    assert max(exact, key=lambda k: (exact[k], -k)) in {g.item_id for g in got}
    for g in got:
        assert exact[g.item_id] - 0.001 * n <= g.n_est <= exact[g.item_id]
        assert exact[g.item_id] >= kth - 0.002 * n


def test_approx_frequent_words(spark, sf):
    counts = {r.word: r.n for r in book.word_count_unicode(spark, sf).collect()}
    n = sum(counts.values())
    got = {r.word: r.n_est for r in book.approx_frequent_words(spark, sf).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, est in got.items():
        assert counts[w] - 0.0001 * n <= est <= counts[w]


def test_approx_distinct_raters(spark, sf):
    exact = {r.item_id: r.c for r in ratings.ratings(spark, sf, ["item_id", "user_id"]).groupBy("item_id")
             .agg(F.countDistinct("user_id").alias("c")).collect()}
    got = {r.item_id: r.raters_est for r in ratings.approx_distinct_raters(spark, sf).collect()}
    assert set(got) == set(exact)
    within = [abs(got[k] - v) <= 0.05 * v for k, v in exact.items()]
    assert sum(within) >= 0.95 * len(within)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.15 * v
        if v <= 1000:
            assert abs(got[k] - v) <= 0.05 * v
