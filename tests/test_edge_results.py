"""Results that must stay right when a table is empty, flat or half-written."""

import os

import pytest
from pyspark.sql import functions as F

from skein.operators import graph, quality, sketches, stats
from skein.streaming.tables import KeyedChangeLog


def test_ingest_without_acceptable_rows_gives_an_empty_table(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, 9)], "id long, stars int")
    rules = [("bad stars", F.coalesce(~F.col("stars").between(1, 5), F.lit(True)))]
    out = quality.ingest(df, rules, os.path.join(scratch, "none"), {"half": F.col("id") % 2})
    assert out.accepted(spark, ["id", "stars"]).collect() == []
    assert out.quarantine(spark).count() == 2


def test_top_k_of_equally_frequent_keys_is_full(spark):
    flat = spark.range(2000).select((F.col("id") % 1000).alias("item"))
    got = sketches.approx_top_k(flat, "item", 10).collect()
    assert len(got) == len({r.item for r in got}) == 10
    assert all(abs(r.n_est - 2) <= 2 for r in got)


def test_top_k_of_skewed_keys(spark):
    skewed = spark.range(10_000).select(F.floor(F.log2(F.col("id") + 1)).cast("long").alias("item"))
    exact = {r.item: r["count"] for r in skewed.groupBy("item").count().collect()}
    got = {r.item: r.n_est for r in sketches.approx_top_k(skewed, "item", 3).collect()}
    assert set(got) == set(sorted(exact, key=exact.get)[-3:])
    assert all(exact[i] - 10 <= n <= exact[i] for i, n in got.items())


def test_small_amounts_are_summed_before_rounding(spark):
    df = spark.createDataFrame([("a", 0.004)] * 5, "k string, x double")
    assert stats.total_by(df, "k", "x").first()["total"] == pytest.approx(0.02)


@pytest.fixture
def chain(spark):
    return spark.createDataFrame([(i, i + 1) for i in range(1, 5)], "src long, dst long")


def test_search_state_belongs_to_one_search(spark, scratch, chain):
    state = os.path.join(scratch, "search")
    assert graph.bfs(spark, chain, 1, state_dir=state).count() == 5
    for other in (lambda: graph.bfs(spark, chain, 2, state_dir=state),
                  lambda: graph.separation(spark, chain, 1, 3, state_dir=state),
                  lambda: graph.bfs(spark, chain, 1, max_hops=2, state_dir=state)):
        with pytest.raises(ValueError, match="another search"):
            other()


def test_half_written_edges_are_written_again(spark, scratch, chain):
    state = os.path.join(scratch, "half")
    spark.createDataFrame([(1, 2, 1)], "src long, dst long, mult long").write.parquet(os.path.join(state, "edges"))
    assert graph.bfs(spark, chain, 1, state_dir=state).count() == 5


def test_unfinished_search_gives_no_distances(spark, scratch, chain):
    search = graph.BreadthFirstSearch(spark, chain, 1, state_dir=os.path.join(scratch, "part")).run(level_budget=1)
    assert search.visited().count() == 2
    with pytest.raises(RuntimeError):
        search.distances()


def test_change_log_keeps_its_content_over_snapshots(spark, scratch):
    schema = spark.range(0).select(F.col("id").alias("k"), F.col("id").alias("n")).schema
    table = KeyedChangeLog(spark, os.path.join(scratch, "log"), ["k"], schema, compact_every=2)
    assert table.current().collect() == []
    for batch in range(6):
        table.sink(spark.createDataFrame([(batch % 2, batch), (10 + batch, batch)], schema), batch)
        table.sink(spark.createDataFrame([(batch % 2, batch), (10 + batch, batch)], schema), batch)  # a replay
    assert {r.k: r.n for r in table.current().collect()} == {0: 4, 1: 5, **{10 + b: b for b in range(6)}}
    assert table._read(table.path + "_snapshots", "upto").agg(F.max("upto")).first()[0] == 4
