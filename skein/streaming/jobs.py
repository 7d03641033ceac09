"""Streaming jobs over tables that arrive as files.

Every job reads its source with Spark's file stream source (files are taken
in arrival order), keeps its state and progress in ``checkpoint_dir``, and by
default processes everything available and stops (``availableNow``); run it
again with the same folders to pick up new files.  With ``once=False`` it keeps
running, and a keyed job returns its table instead of a result: ``current()``
reads what has arrived so far, ``query.stop()`` ends the stream.  Stopping at any point and restarting with the
same folders gives the same final content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.text import tokens
from skein.operators.quality import reject_reason, week_of_epoch_seconds, year_of_epoch_seconds
from skein.sources.tables import SCHEMAS
from skein.streaming.tables import KeyedChangeLog


def stream_source(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or a single file
    given by its path) with the table's declared schema."""
    if os.path.isfile(path):
        path = path[:-1] + f"[{path[-1]}]"  # a one-file glob: the source needs a folder or a pattern
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint_dir: str, once: bool, name: str):
    writer = writer.option("checkpointLocation", os.path.join(checkpoint_dir, name))
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime="10 seconds").start()


def _keyed(spark, agg: DataFrame, out_dir: str, checkpoint_dir: str, keys: list[str], once: bool, name: str):
    table = KeyedChangeLog(spark, os.path.join(out_dir, name), keys, agg.schema)
    table.query = _run(agg.writeStream.outputMode("update").foreachBatch(table.sink), checkpoint_dir, once, name)
    return table


def stream_rating_histogram(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                            once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | KeyedChangeLog:
    """Rows per star value (0 and null included), kept current."""
    agg = stream_source(spark, source, "ratings", max_files_per_trigger).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"))
    table = _keyed(spark, agg, out_dir, checkpoint_dir, ["rating"], once, "rating_histogram")
    return table.current() if once else table


def stream_top_items(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, k: int = 10,
                     once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | KeyedChangeLog:
    """Per-title counts kept current; the result is their top ``k``."""
    agg = stream_source(spark, source, "ratings", max_files_per_trigger).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"))
    table = _keyed(spark, agg, out_dir, checkpoint_dir, ["item_id"], once, "item_counts")
    return table if not once else table.current().orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(k)


def stream_weekly_chart(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, k: int = 10,
                        once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | KeyedChangeLog:
    """The ``k`` titles with most ratings of every week, from per-week counts
    kept current.  Weeks start on Monday, 00:00 UTC.  No watermark is set: a
    rating counts in the week it was given, however late it arrives, and so
    corrects that week's chart (state is one count per week and title rated in
    it).  With ``once=False`` pass the table's ``current()`` to
    :func:`weekly_chart`."""
    rated = stream_source(spark, source, "ratings", max_files_per_trigger)
    agg = rated.groupBy(week_of_epoch_seconds(F.col("rated_at")).alias("week_start"), "item_id").agg(
        F.count(F.lit(1)).alias("n"))
    table = _keyed(spark, agg, out_dir, checkpoint_dir, ["week_start", "item_id"], once, "weekly_counts")
    return weekly_chart(table.current(), k) if once else table


def weekly_chart(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(week_start, rank, item_id, n)``: the ``k`` most frequent titles of each
    week, ties by smaller id.  Tasks cut their part of a week to ``k`` rows
    before the shuffle."""
    order = Window.partitionBy("week_start").orderBy(F.col("n").desc(), "item_id")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "week_start", "rank", "item_id", "n")


def stream_station_min(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                       once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | KeyedChangeLog:
    """Lowest exact-``TMIN`` reading per station.  No watermark is set: a row
    counts however late it arrives (state is one value per station)."""
    s = stream_source(spark, source, "weather_readings", max_files_per_trigger)
    agg = (s.where((F.col("measure") == "TMIN") & F.col("value").isNotNull())
           .groupBy("station_id").agg(F.min("value").alias("min_tenths_c")))
    table = _keyed(spark, agg, out_dir, checkpoint_dir, ["station_id"], once, "station_min")
    return table.current() if once else table


def stream_word_count(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                      once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | KeyedChangeLog:
    """Unicode word counts of arriving lines, kept current."""
    s = stream_source(spark, source, "book_lines", max_files_per_trigger)
    agg = s.select(F.explode(tokens("value", "unicode")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    table = _keyed(spark, agg, out_dir, checkpoint_dir, ["word"], once, "word_count")
    return table.current() if once else table


def stream_customer_totals(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                           once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | KeyedChangeLog:
    """Running exact spend and line count per customer; each micro-batch
    rewrites only the customers it changed."""
    s = stream_source(spark, source, "purchases", max_files_per_trigger)
    agg = s.groupBy("cust_id").agg(F.sum(F.col("amount").cast("decimal(12,2)")).cast("decimal(22,2)").alias("total_spent"),
                                   F.count(F.lit(1)).alias("n_lines"))
    table = _keyed(spark, agg, out_dir, checkpoint_dir, ["cust_id"], once, "customer_totals")
    return table.current() if once else table


def rating_stream_rules() -> list:
    """Ordered (reason, condition) rejection rules."""
    return [
        ("null rating", F.col("rating").isNull()),
        ("rating outside 1-5", ~F.col("rating").between(1, 5)),
    ]


def stream_ratings_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                          once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append valid ratings once each to a table partitioned by year, and
    invalid ones to a quarantine, as two exactly-once file-sink queries.

    Repeated deliveries are dropped by streaming de-duplication on all four
    columns, whose state lives in the checkpoint; the file sink's commit log
    makes each appended file visible exactly once."""
    s = stream_source(spark, source, "ratings", max_files_per_trigger)
    tagged = s.withColumn("reason", reject_reason(rating_stream_rules()))
    cols = ["user_id", "item_id", "rating", "rated_at"]
    accepted = (tagged.where(F.col("reason").isNull()).select(cols).dropDuplicates(cols)
                .withColumn("year", year_of_epoch_seconds(F.col("rated_at"))))
    rejected = tagged.where(F.col("reason").isNotNull())
    acc_path = os.path.join(out_dir, "ratings_clean")
    q_path = os.path.join(out_dir, "ratings_quarantine")
    _run(accepted.writeStream.format("parquet").option("path", acc_path).partitionBy("year").outputMode("append"),
         checkpoint_dir, once, "ratings_clean")
    _run(rejected.writeStream.format("parquet").option("path", q_path).outputMode("append"),
         checkpoint_dir, once, "ratings_quarantine")
    return spark.read.schema(accepted.schema).parquet(acc_path).select(cols)
