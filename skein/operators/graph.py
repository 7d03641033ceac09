"""Graph degree and breadth-first search over a directed multigraph.

Degree is an aggregate over adjacency rows.  Breadth-first search is a level-
synchronous loop on the driver in which every level is one distributed job:

1. The edge list is collapsed once to ``(src, dst, mult)`` — repeated edges
   carry a multiplicity instead of repeated rows — and written to the run's
   state folder, so every level reads a compact table and the hub's repeated
   neighbour entries are pre-aggregated.
2. Level k joins the edges to the frontier (vertices at distance k-1),
   keeps the distinct targets and removes every vertex already visited.  The
   new frontier is written as its own table, which cuts the lineage: a lost
   executor never recomputes earlier levels, and a stopped run resumes from the
   last level whose progress row was written.
3. The loop ends at ``max_hops``, on an empty frontier, or (for separation) at
   the first level that reaches the target.

Only per-level counts return to the driver.  Spark picks the join strategy for
each level from the size of the frontier table it has just written (a small
frontier is broadcast, a large one is shuffled with adaptive skew splitting).
"""

from __future__ import annotations

import os
from collections import namedtuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.ranking import smallest_name, with_names, with_rank
from skein.session import new_run_dir

_LEVEL_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("distance", T.IntegerType())])
_Level = namedtuple("_Level", ["level", "new_vertices", "target_hit"])
_PROGRESS_SCHEMA = T.StructType(
    [T.StructField("level", T.IntegerType()), T.StructField("new_vertices", T.LongType()),
     T.StructField("target_hit", T.BooleanType())]
)


def degrees(adjacency: DataFrame) -> DataFrame:
    """``(id, degree)``: neighbour entries summed over all of a vertex's rows;
    0 for rows holding only the id.  Partial aggregation in the scan tasks
    keeps a hub with very many rows from concentrating in one task."""
    return adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("long").alias("degree"))


def top_connected(deg: DataFrame, names: DataFrame, k: int = 10, names_id: str = "hero_id",
                  names_col: str = "name") -> DataFrame:
    """The ``k`` vertices of highest degree (ties by smaller id), named and
    ranked 1..k."""
    top = deg.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)
    named = with_names(top, "id", names, names_id, names_col, out="name")
    ranked = with_rank(named, [F.col("degree").desc(), F.col("id").asc()])
    return ranked.select("id", "name", "degree", F.col("rank").cast("int"))


def least_connected(deg: DataFrame, names: DataFrame, names_id: str = "hero_id", names_col: str = "name") -> DataFrame:
    """Every named vertex at the smallest degree over all vertices (named or
    not).  The one-row minimum is broadcast for a semi-join; the names are
    reduced to the smallest per id after being filtered to those vertices."""
    lowest = deg.agg(F.min("degree").alias("degree"))
    at_min = deg.join(F.broadcast(lowest), "degree", "left_semi")
    dim = smallest_name(names.join(at_min.select(F.col("id").alias(names_id)), names_id, "left_semi"), names_id, names_col)
    return at_min.join(dim.select(F.col(names_id).alias("id"), F.col(names_col).alias("name")), "id", "inner").select(
        "id", "name", "degree")


def weighted_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, mult)``: distinct edges with their number of repeats."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


class BreadthFirstSearch:
    """Resumable level-synchronous BFS from ``source`` over directed ``edges``.

    ``state_dir`` holds the compact edge table, one table per level and a
    progress table; passing the same folder again resumes a stopped run.
    ``level_budget`` bounds how many new levels this call computes (useful to
    cap a job's runtime on a shared cluster; the next call continues)."""

    def __init__(self, spark: SparkSession, edges: DataFrame, source: int, max_hops: int = 10,
                 state_dir: str | None = None, target: int | None = None):
        self.spark = spark
        self.source = int(source)
        self.max_hops = int(max_hops)
        self.target = None if target is None else int(target)
        self.state_dir = state_dir or new_run_dir(spark, "bfs")
        self._edges_in = edges
        self._prog: list | None = None
        self._edge_table: DataFrame | None = None

    # -- paths ---------------------------------------------------------------
    def _p(self, *parts: str) -> str:
        return os.path.join(self.state_dir, *parts)

    def _level_path(self, k: int) -> str:
        return self._p("levels", f"level={k}")

    # -- state ---------------------------------------------------------------
    def _saved(self, path: str) -> str | None:
        """The one value written to ``path``, if its write completed."""
        try:
            row = self.spark.read.schema("value string").parquet(path).first()
        except AnalysisException:
            return None
        return row and row["value"]

    def _claim_state(self) -> None:
        """Tie the state folder to this search, or refuse one of another search."""
        asked = f"source={self.source} target={self.target} max_hops={self.max_hops} inputs={sorted(self._edges_in.inputFiles())}"
        saved = self._saved(self._p("search"))
        if saved is None:
            self.spark.createDataFrame([(asked,)], "value string").write.mode("overwrite").parquet(self._p("search"))
        elif saved != asked:
            raise ValueError(f"{self.state_dir} holds the state of another search: {saved}")

    def _progress(self) -> list:
        """Completed levels, read once from the progress table and then kept
        current in memory by :meth:`_record` (this object is its only writer
        while it runs)."""
        if self._prog is None:
            try:
                rows = self.spark.read.schema(_PROGRESS_SCHEMA).parquet(self._p("progress")).collect()
            except AnalysisException:
                rows = []
            self._prog = sorted(((r.level, r.new_vertices, r.target_hit) for r in rows))
        return [_Level(*t) for t in self._prog]

    def _edges(self) -> DataFrame:
        if self._edge_table is None:
            path, done = self._p("edges"), self._p("edges_done")
            # A write that was cut short leaves files too; only the mark set after it counts.
            if self._saved(done) is None:
                weighted_edges(self._edges_in).write.mode("overwrite").parquet(path)
                self.spark.createDataFrame([("written",)], "value string").write.mode("overwrite").parquet(done)
            self._edge_table = self.spark.read.parquet(path)
        return self._edge_table

    def _record(self, level: int, new_vertices: int, target_hit: bool) -> None:
        row = [(level, new_vertices, target_hit)]
        self.spark.createDataFrame(row, _PROGRESS_SCHEMA).write.mode("append").parquet(self._p("progress"))
        self._progress()
        self._prog = sorted(set(self._prog) | {(level, new_vertices, target_hit)})

    def _level(self, k: int) -> DataFrame:
        return self.spark.read.schema(T.StructType([T.StructField("id", T.LongType())])).parquet(self._level_path(k))

    def visited(self) -> DataFrame:
        """``(id, distance)`` for every vertex reached by the completed levels."""
        done = [r.level for r in self._progress()]
        if not done:
            return self.spark.createDataFrame([], _LEVEL_SCHEMA)
        paths = [self._level_path(k) for k in done]
        df = self.spark.read.option("basePath", self._p("levels")).parquet(*paths)
        return df.select(F.col("id").cast("long"), F.col("level").cast("int").alias("distance"))

    def finished(self) -> bool:
        prog = self._progress()
        if not prog:
            return False
        last = prog[-1]
        return last.level >= self.max_hops or last.new_vertices == 0 or bool(last.target_hit) or (
            self.target is not None and self.target == self.source)

    # -- the loop -------------------------------------------------------------
    def run(self, level_budget: int | None = None) -> "BreadthFirstSearch":
        self._claim_state()
        prog = self._progress()
        if not prog:
            self.spark.createDataFrame([(self.source,)], "id long").write.mode("overwrite").parquet(self._level_path(0))
            self._record(0, 1, self.target is not None and self.target == self.source)
            prog = self._progress()
        edges = self._edges()
        budget = level_budget if level_budget is not None else self.max_hops
        while not self.finished() and budget > 0:
            k = prog[-1].level + 1
            frontier = self._level(k - 1)
            seen = self.visited().select("id")
            reached = edges.join(frontier.withColumnRenamed("id", "src"), "src", "left_semi").select(F.col("dst").alias("id")).distinct()
            new = reached.join(seen, "id", "left_anti")
            new.write.mode("overwrite").parquet(self._level_path(k))
            level = self._level(k)
            n_new = level.count()
            hit = False
            if self.target is not None and n_new > 0:
                hit = level.where(F.col("id") == F.lit(self.target)).limit(1).count() > 0
            self._record(k, n_new, hit)
            prog = self._progress()
            budget -= 1
        return self

    def distances(self) -> DataFrame:
        """Distances of a finished search; one that was stopped by its level
        budget has only those in :meth:`visited` so far."""
        if not self.finished():
            raise RuntimeError("the search has levels left; run it on, or read visited()")
        return self.visited().where(F.col("distance") <= self.max_hops)

    def separation(self) -> DataFrame:
        """One row ``(source, target, hops, hits)``; hits counts edge rows from
        the level before ``hops`` into the target, repeats included."""
        if self.target is None:
            raise ValueError("separation needs a target")
        schema = "source long, target long, hops int, hits long"
        if self.target == self.source:
            return self.spark.createDataFrame([(self.source, self.target, 0, 0)], schema)
        hit_levels = [r.level for r in self._progress() if r.target_hit]
        if not hit_levels:
            return self.spark.createDataFrame([(self.source, self.target, None, 0)], schema)
        hops = hit_levels[0]
        into = self._edges().where(F.col("dst") == F.lit(self.target))
        hits = into.join(self._level(hops - 1).withColumnRenamed("id", "src"), "src", "left_semi").agg(
            F.coalesce(F.sum("mult"), F.lit(0)).cast("long").alias("hits"))
        return hits.select(F.lit(self.source).cast("long").alias("source"), F.lit(self.target).cast("long").alias("target"),
                           F.lit(hops).cast("int").alias("hops"), "hits")

    def level_stats(self) -> DataFrame:
        """``(distance, frontier_size, edges_expanded)`` per reached level."""
        out_deg = self._edges().groupBy(F.col("src").alias("id")).agg(F.sum("mult").alias("out_edges"))
        return (self.distances().join(out_deg, "id", "left").groupBy("distance")
                .agg(F.count(F.lit(1)).alias("frontier_size"),
                     F.coalesce(F.sum("out_edges"), F.lit(0)).cast("long").alias("edges_expanded")))


def bfs(spark: SparkSession, edges: DataFrame, source: int, max_hops: int = 10, state_dir: str | None = None) -> DataFrame:
    """``(id, distance)`` for every vertex within ``max_hops`` of ``source``."""
    return BreadthFirstSearch(spark, edges, source, max_hops, state_dir).run().distances()


def separation(spark: SparkSession, edges: DataFrame, source: int, target: int, max_hops: int = 10,
               state_dir: str | None = None) -> DataFrame:
    """Degrees of separation between ``source`` and ``target``."""
    return BreadthFirstSearch(spark, edges, source, max_hops, state_dir, target=target).run().separation()


def bfs_levels(spark: SparkSession, edges: DataFrame, source: int, max_hops: int = 10,
               state_dir: str | None = None) -> DataFrame:
    """Per-level frontier sizes and expanded edge rows."""
    return BreadthFirstSearch(spark, edges, source, max_hops, state_dir).run().level_stats()
