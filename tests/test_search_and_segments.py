"""Search by a written index, customer segments, suggestions and retention on small made-up rows."""

import datetime
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.operators import cohorts, search, segments
from skein.plans import purchases
from skein.session import new_run_dir


def plain_search(lines, phrase, k):
    words = {line: re.findall(r"\w+", line.lower()) for line in set(lines) if re.search(r"\w", line)}
    mean, n = sum(map(len, words.values())) / len(words), len(words)
    scores = {}
    for q in set(re.findall(r"\w+", phrase.lower())):
        d = sum(q in w for w in words.values())
        for line, w in words.items():
            if f := w.count(q):
                scores[line] = scores.get(line, 0) + math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (
                    f + 0.3 + 0.9 * len(w) / mean)
    return sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:k]


def test_one_index_answers_many_phrases(spark):
    rng = np.random.default_rng(5)
    lines = [" ".join(rng.choice(list("abcdefghij"), rng.integers(1, 12), p=np.arange(10, 0, -1) / 55)) for _ in range(300)]
    lines += ["A b, a!", "A b, a!", "", "--", "Été à b", "zz zz", "zz  zz", "zz. zz"]
    path = new_run_dir(spark, "index")
    search.write_index(spark.createDataFrame([(x,) for x in lines], "value string"), path)
    for phrase, k in (("A j b a", 10), ("été", 10), ("zz", 2), ("i", 1000)):
        got = search.search(spark, path, phrase, k).collect()
        want = plain_search(lines, phrase, k)
        assert [r.line for r in got] == [line for line, _ in want], phrase
        assert [r.score for r in got] == pytest.approx([s for _, s in want])
        assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert search.search(spark, path, "nowhere", 10).collect() == [] == search.search(spark, path, " ?", 10).collect()
    search.write_index(spark.createDataFrame([("",)], "value string"), path + "-empty")
    assert search.search(spark, path + "-empty", "a", 10).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_are_near_the_centre_of_their_segment(spark, data_root, folder):
    got = purchases.customer_segments(spark, os.path.join(data_root, folder)).collect()
    x = np.log([[r.n_lines, r.avg_amount] for r in got])
    x = (x - x.mean(0)) / x.std(0)
    own = np.array([r.segment for r in got])
    assert set(own) == {1, 2, 3, 4, 5}
    distance = ((x[:, None] - np.array([x[own == s].mean(0) for s in range(1, 6)])) ** 2).sum(2)
    assert np.mean(distance.argmin(1) + 1 == own) >= 0.99
    assert distance[np.arange(len(own)), own - 1].sum() <= 0.35 * (x ** 2).sum()


def test_every_segment_occurs_when_enough_rows_differ(spark):
    split = lambda values, k: [r.segment for r in segments.segments(
        spark.createDataFrame([(float(v),) for v in values], "v double"), {"v": F.col("v")}, k).collect()]
    assert set(split([1] * 500 + [2, 3, 4, 1000], 5)) == {1, 2, 3, 4, 5}
    assert len(set(split([7] * 20 + [8], 5))) == 2
    assert set(split([7] * 5, 3)) <= {1, 2, 3}
    assert split([], 3) == []


def test_retention_shows_months_without_anyone(spark):
    at = lambda *day: int(datetime.datetime(*day, tzinfo=datetime.timezone.utc).timestamp())
    rows = [(1, at(2020, 11, 30)), (1, at(2021, 2, 1)), (2, at(2020, 11, 1)), (2, at(2020, 11, 1)), (3, at(2021, 2, 28))]
    got = cohorts.retention(spark.createDataFrame(rows, "u long, at long"), "u", cohorts.month_of_epoch_seconds(F.col("at")))
    first, second = datetime.date(2020, 11, 1), datetime.date(2021, 2, 1)
    assert sorted(map(tuple, got.collect())) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]
    assert cohorts.retention(got.select(F.lit(1).alias("u"), F.lit(0).alias("m")).limit(0), "u", F.col("m")).collect() == []


def test_purchases_out_of_line_go_to_quarantine(spark, tmp_path):
    rows = [(1, 1, a) for a in ("1.00", "1.01", "100.50", "-100.50", "100.51", None, "0.00", "1.00", "1.01")] + [(1, 2, "-9.00")]
    lines = spark.createDataFrame(rows, "cust_id long, item_id long, amount string")
    lines.withColumn("amount", F.col("amount").cast("decimal(12,2)")).write.parquet(str(tmp_path / "purchases.parquet"))
    kept = purchases.ingest_purchases(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    # The median of 1.00, 1.00, 1.01, 1.01, 100.50 and 100.51 is 1.01.
    assert len(kept) == 9
    bad = {(r.amount, r.reason) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert bad == {(None, "null amount")}
    strict = purchases.ingest_purchases(spark, str(tmp_path), 99, str(tmp_path / "strict")).collect()
    assert len(strict) == 6 and sum(str(r.amount) == "1.00" for r in strict) == 2
