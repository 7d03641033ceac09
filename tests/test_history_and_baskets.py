"""Rating histories, association rules and phrases on small made-up rows."""

from collections import Counter
from itertools import permutations

import pytest

from skein.operators.baskets import association_rules
from skein.operators.history import validity_periods
from skein.operators.text import phrases


def test_a_late_row_splits_the_period_it_falls_into(spark):
    periods = lambda rows: sorted(tuple(r)[1:] for r in validity_periods(
        spark.createDataFrame(rows, "k long, stars int, at long"), ["k"], "stars", "at").collect())
    seen = [(1, 5, 10), (1, 5, 20), (1, 2, 30), (1, 4, 30), (1, 5, 10)]
    assert periods(seen) == [(4, 30, None), (5, 10, 30)]
    assert periods([*seen, (1, 3, 15)]) == [(3, 15, 20), (4, 30, None), (5, 10, 15), (5, 20, 30)]
    assert periods([*seen, (1, 5, 15)]) == periods(seen)


def test_rules_when_one_product_is_in_nearly_every_basket(spark):
    baskets = {b: {0} | {b % 7 + 1, b % 3 + 1} if b else {9} for b in range(60)}
    lines = [(b, i) for b, items in baskets.items() for i in items] * 2
    got = association_rules(spark.createDataFrame(lines, "b long, i long"), "b", "i", 5).collect()
    both = Counter(p for items in baskets.values() for p in permutations(items, 2))
    holds = Counter(i for items in baskets.values() for i in items)
    assert {(r.item, r.then_item): r.n_both for r in got} == {p: n for p, n in both.items() if n >= 5}
    for r in got:
        assert r.confidence == pytest.approx(r.n_both / holds[r.item])
        assert r.lift == pytest.approx(r.confidence / (holds[r.then_item] / 60))


def test_phrases_when_one_word_is_in_nearly_every_line(spark):
    lines = ["the w%d the x" % (i % 4) for i in range(40)] + ["a a a", "one", "", "A, the—end"]
    got = {(r.word1, r.word2): (r.n, r.lift) for r in phrases(spark.createDataFrame([(x,) for x in lines], "value string")).collect()}
    assert got["a", "a"][0] == 2 and got["the", "x"][0] == 40 and got["the", "end"][0] == 1
    assert got["the", "x"][1] == pytest.approx(40 * 124 / (81 * 40))
    assert sum(n for n, _ in got.values()) == 124
    assert phrases(spark.createDataFrame([("one",)], "value string")).collect() == []
