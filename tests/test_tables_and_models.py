"""Merged totals, learned recommendations, readers and plan shapes."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from skein.operators.merge import TotalsTable
from skein.plans import purchases, ratings, weather
from skein.sources.records import rows_to_table
from skein.sources.tables import SCHEMAS

from .helpers import rows


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_totals_table_is_idempotent(spark, sf001, tmp_path, snapshot_every):
    src = purchases.purchases(spark, sf001)
    bucket = F.pmod(F.xxhash64(*src.columns), F.lit(5))
    table = TotalsTable(spark, str(tmp_path / "totals"), snapshot_every=snapshot_every)
    assert table.current().collect() == []
    merged = [table.merge(src.where(bucket == b), str(b)) for b in [0, 1, 2, 2, 3, 4, 0]]
    assert merged == [True, True, True, False, True, True, False]
    want = src.groupBy("cust_id").agg(F.sum("amount").cast("decimal(22,2)").alias("t"),
                                      F.count(F.lit(1)).alias("n")).collect()
    assert rows(table.current().collect()) == rows(want)
    assert all(table.applied(str(b)) for b in range(5)) and not table.applied("5")


def test_a_merge_leaves_earlier_files_alone_and_an_unlogged_one_is_redone(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path / "totals"))
    batch = spark.createDataFrame([(1, 2.5), (1, None), (2, None)], "cust_id long, amount double")
    table.merge(batch, "a")
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet") if f.is_file()}
    # What a merge that died before its log row leaves behind.
    batch.selectExpr("cust_id", "CAST(9 AS DECIMAL(22,2)) AS total_spent", "9L AS n_lines").write.parquet(
        str(tmp_path / "totals" / "v2-unfinished"))
    assert table.merge(batch.where("cust_id = 1"), "b")
    assert {f: f.stat().st_mtime_ns for f in before} == before
    assert {tuple(r) for r in table.current().selectExpr("cust_id", "CAST(total_spent AS DOUBLE)", "n_lines").collect()} == {
        (1, 5.0, 4), (2, None, 1)}


def test_predictions_beat_the_mean(spark, sf001):
    pred = ratings.predict_ratings(spark, sf001)
    m = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("als"),
                 F.sqrt(F.avg((F.col("baseline") - F.col("rating")) ** 2)).alias("mean"),
                 F.count(F.lit(1)).alias("n")).collect()[0]
    assert m.n > 100
    assert m.als < m.mean


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = weather.min_tenths_by_station(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(measure,TMIN)" in plan.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<station_id:string,measure:string,value:float>" in plan


def test_all_anchor_top_k_is_limited_before_the_shuffle(spark, sf001):
    from skein.operators import similarity as sim

    pairs = sim.item_cosine(ratings.ratings(spark, sf001, ["user_id", "item_id", "rating"]))
    plan = _plan(sim.neighbors_all_anchors(pairs, 0.95, 20, 10))
    assert "WindowGroupLimit" in plan


def test_rows_to_table_in_chunks(spark, tmp_path):
    recs = [(i, None if i % 3 == 0 else f"n{i}", i % 50, None) for i in range(2500)] + [(1, "n1", 1, None)]
    df = rows_to_table(spark, iter(recs), SCHEMAS["people"], chunk_rows=1000, path=str(tmp_path / "t"))
    assert rows(df.collect()) == rows(recs)
