"""Streaming jobs stopped part-way and restarted give the batch answer."""

import os

from pyspark.sql import functions as F

from skein import streaming
from skein.plans import purchases, ratings, streams

from .helpers import duck, rows


def test_histogram_restart(spark, sf001, tmp_path):
    src = ratings.ratings(spark, sf001)
    land = str(tmp_path / "landing")
    os.makedirs(land)
    bucket = F.pmod(F.xxhash64(*src.columns), F.lit(4))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for b in (0, 1):
        src.where(bucket == b).coalesce(1).write.parquet(os.path.join(land, f"d{b}"))
    # the first run sees two deliveries, one per micro-batch, and stops
    first = streaming.stream_rating_histogram(spark, os.path.join(land, "d*"), out, ck, max_files_per_trigger=1)
    assert 0 < sum(r.n for r in first.collect()) < src.count()
    for b in (2, 3):
        src.where(bucket == b).coalesce(1).write.parquet(os.path.join(land, f"d{b}"))
    final = streaming.stream_rating_histogram(spark, os.path.join(land, "d*"), out, ck)
    want = ratings.rating_histogram(spark, sf001).collect()
    assert rows(final.collect()) == rows(want)


def test_customer_totals_restart(spark, sf001, tmp_path):
    src = purchases.purchases(spark, sf001)
    land = str(tmp_path / "landing")
    os.makedirs(land)
    bucket = F.pmod(F.xxhash64(*src.columns), F.lit(3))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for b in range(3):
        # deliver one more file, then run the job to completion and stop it
        src.where(bucket == b).coalesce(1).write.parquet(os.path.join(land, f"d{b}"))
        got = streaming.stream_customer_totals(spark, os.path.join(land, "d*"), out, ck)
    want = (src.groupBy("cust_id").agg(F.sum("amount").cast("decimal(22,2)").alias("t"),
                                       F.count(F.lit(1)).alias("n")).collect())
    assert rows(got.collect()) == rows(want)


def test_ratings_ingest_restart_no_duplicates(spark, sf001, tmp_path):
    src = ratings.ratings(spark, sf001)
    land = str(tmp_path / "landing")
    os.makedirs(land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    half = src.where(F.col("user_id") % 2 == 0)
    half.coalesce(1).write.parquet(os.path.join(land, "a"))
    streaming.stream_ratings_ingest(spark, os.path.join(land, "*"), out, ck)
    # the second delivery repeats the first one in full
    src.coalesce(1).write.parquet(os.path.join(land, "b"))
    got = streaming.stream_ratings_ingest(spark, os.path.join(land, "*"), out, ck)
    want = ratings.ingest_ratings(spark, sf001).collect()
    assert rows(got.collect()) == rows(want)


def test_weekly_chart_is_corrected_by_late_ratings(spark, sf001, tmp_path):
    src = ratings.ratings(spark, sf001)
    land, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(land)
    late = F.pmod(F.xxhash64("user_id", "rated_at"), F.lit(3)) == 0
    chart = lambda: streaming.stream_weekly_chart(spark, os.path.join(land, "d*"), out, ck, max_files_per_trigger=1)
    src.where(~late).coalesce(1).write.parquet(os.path.join(land, "d1"))
    first = rows(chart().collect())
    # a third of every week arrives after the job has been stopped, in two deliveries
    for i in (0, 1):
        src.where(late & (F.col("user_id") % 2 == i)).coalesce(1).write.parquet(os.path.join(land, f"d{2 + i}"))
    final = rows(chart().collect())
    assert final == rows(duck(sf001).sql(streams.WEEKLY_CHART_SQL).fetchall())
    assert first != final and {r[0] for r in first} == {r[0] for r in final}
