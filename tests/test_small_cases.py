"""Small hand-checked cases for the semantics that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from skein.operators import similarity, stats, text

# Made-up ratings: (user, item, rating); user 4 rates item 50 with a zero.
RATINGS = [(1, 10, 5), (1, 20, 3), (1, 30, 4), (2, 10, 4), (2, 20, 2), (3, 20, 5), (3, 30, 1), (3, 40, 2),
           (4, 50, 0), (4, 60, 3)]
COSINE = {(10, 20): (0.996241, 2), (10, 30): (1.0, 1), (20, 30): (0.707107, 2), (20, 40): (1.0, 1),
          (30, 40): (1.0, 1), (50, 60): (0.0, 1)}
JACCARD = {(20, 10): 0.0, (30, 10): 0.0, (30, 20): 0.5, (40, 20): 0.0, (40, 30): 1 / 3, (60, 50): 0.0}

# Made-up adjacency lines, including a repeated vertex and id-only lines.
GRAPH = ["1 2 3", "2 1 4", "3 1 4", "3 4", "4 2 3 5", "5 4", "6", "7", "", "   "]


@pytest.fixture
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, item_id long, rating int")


def test_cosine_small(ratings):
    got = {(r.item1, r.item2): (round(r.score, 6), r.n_pairs) for r in similarity.item_cosine(ratings).collect()}
    assert got == COSINE


def test_cosine_repeats_multiply(spark):
    # a repeated row doubles the pair rows; a null rating adds to one side's norm only
    df = spark.createDataFrame([(1, 1, 2), (1, 1, 2), (1, 2, 3), (2, 1, None), (2, 2, 4)],
                               "user_id long, item_id long, rating int")
    raw = similarity.corated_pairs(df).collect()
    assert len(raw) == 3
    r = similarity.item_cosine(df).collect()[0]
    # brute force over the three pair rows
    sxy, sxx, syy = 2 * 3 * 2, 2 * 2 * 2, 3 * 3 * 2 + 4 * 4
    assert r.n_pairs == 2
    assert r.score == pytest.approx(sxy / (sxx ** 0.5 * syy ** 0.5))


def test_anchor_cosine_equals_all_pairs(ratings):
    allp = {(r.item1, r.item2): r.score for r in similarity.item_cosine(ratings).collect()}
    for anchor in (10, 20, 30, 40, 50, 60):
        got = {r.item_id: r.score for r in similarity.anchor_cosine(ratings, anchor).collect()}
        want = {(b if a == anchor else a): s for (a, b), s in allp.items() if anchor in (a, b)}
        assert got == pytest.approx(want)


def test_similar_by_cosine_thresholds_are_strict(ratings):
    got = similarity.similar_by_cosine(ratings, 20, min_score=0.7071, min_pairs=1).collect()
    assert [r.item_id for r in got] == [10, 30]
    assert similarity.similar_by_cosine(ratings, 20, min_score=0.7071, min_pairs=2).collect() == []


def _jaccard_by_hand(rows):
    baskets, lower = {}, {}
    for user, item in rows:
        baskets.setdefault(user, set()).add(item)
    for items in baskets.values():
        for a in items:
            lower.setdefault(a, set()).update(b for b in items if b < a)
    return {(a, b): len(lower[a] & lower[b]) / len(lower[a] | lower[b]) for a in lower for b in lower[a]}


# Made-up line mixing accents, punctuation, an apostrophe and CJK.
LINE = "Café café, caf! Don't 東京"


def _counts(spark, tokenizer):
    df = spark.createDataFrame([(LINE,)], "value string")
    return {r.word: r.n for r in text.word_counts(df, tokenizer=tokenizer).collect()}


def test_tokenizers(spark):
    assert _counts(spark, "whitespace") == {"Café": 1, "café,": 1, "caf!": 1, "Don't": 1, "東京": 1}
    assert _counts(spark, "unicode") == {"café": 2, "caf": 1, "don": 1, "t": 1, "東京": 1}
    assert _counts(spark, "ascii") == {"caf": 3, "don": 1, "t": 1}


def test_whitespace_separators(spark):
    # no-break space, em space, U+001C, tabs and runs of spaces all separate
    df = spark.createDataFrame([("a b c\u001cd\te   f ",), ("",), ("   ",)], "value string")
    got = {r.word: r.n for r in text.word_counts(df, tokenizer="whitespace").collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}


def test_unicode_numbers_and_marks(spark):
    # ² and ½ are numbers; a combining acute accent separates
    df = spark.createDataFrame([("x² ½ ét",)], "value string")
    got = {r.word: r.n for r in text.word_counts(df, tokenizer="unicode").collect()}
    assert got == {"x²": 1, "½": 1, "e": 1, "t": 1}


def test_ascii_labels(spark):
    df = spark.createDataFrame([(LINE,)], "value string")
    got = sorted((r.label, r.n) for r in text.ascii_labels(text.word_counts(df, tokenizer="unicode")).collect())
    assert got == [("caf", 1), ("caf", 2), ("don", 1), ("t", 1)]


# Made-up station readings with a surplus-free layout.
READINGS = [("A", "TMIN", -148.0), ("A", "TMIN", -75.0), ("A", "TMAX", -200.0), ("B", "TMIN", 0.0),
            ("B", "TMIN_EST", -100.0), ("C", "PRCP", 5.0), ("D", "TMIN", None), ("E", "tmin", -50.0)]


def test_temperatures(spark):
    df = spark.createDataFrame(READINGS, "station_id string, measure string, value float")
    eq = {r.station_id: r.temp_f for r in stats.min_temperature_f(df).collect()}
    assert eq == {"A": 5.36, "B": 32.0}
    co = {r.station_id: r.temp_f for r in stats.min_temperature_f(df, match="contains").collect()}
    assert co == {"A": 5.36, "B": 14.0}
    ordered = [r.station_id for r in stats.min_temperature_f(df).collect()]
    assert ordered == ["A", "B"]


def test_exact_mean_rounding(spark):
    # 1/8 and 3/8 steps land exactly on halves; 2.675 must round up
    df = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (2, 2), (2, 2), (2, 2), (2, 2), (2, 2), (2, 2), (2, 2),
                                (3, None), (4, 2675), (4, 2675)],
                               "k int, v int")
    got = {r.k: r.m for r in stats.mean_by(df, "k", "v", out="m", places=2).collect()}
    assert got == {1: 2.5, 2: 1.88, 3: None, 4: 2675.0}
    df2 = spark.createDataFrame([(1, 2675)] + [(1, 0)] * 999, "k int, v int")
    assert stats.mean_by(df2, "k", "v", out="m", places=2).collect()[0].m == 2.68


def test_totals_are_exact(spark):
    df = spark.createDataFrame([(1, "0.10"), (1, "0.20"), (2, None), (3, "-1.005")], "c int, a string")
    df = df.withColumn("a", F.col("a").cast("decimal(12,3)"))
    got = {r.c: r.t for r in stats.total_by(df, "c", "a", out="t").collect()}
    assert got == {1: 0.3, 2: None, 3: -1.005}
    rounded = {r.c: r.t for r in stats.total_by(df, "c", "a", out="t", places=2).collect()}
    assert rounded[3] == -1.01
