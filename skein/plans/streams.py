"""Streaming jobs run over a stored table: the table's files are read as a
stream into result tables under the session's shared folder, and the final
content is returned.  Each call starts a fresh run; the functions in
:mod:`skein.streaming` take explicit folders for continuing runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skein import streaming
from skein.session import new_run_dir
from skein.sources.tables import table_path


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return os.path.join(run, "out"), os.path.join(run, "checkpoints")


def streaming_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_rating_histogram(spark, table_path(data_dir, "ratings"), *_dirs(spark, "stream_histogram"))


def streaming_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_top_items(spark, table_path(data_dir, "ratings"), *_dirs(spark, "stream_top_items"))


def streaming_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_ratings_ingest(spark, table_path(data_dir, "ratings"), *_dirs(spark, "stream_ingest"))


def streaming_station_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_station_min(spark, table_path(data_dir, "weather_readings"), *_dirs(spark, "stream_station_min"))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_word_count(spark, table_path(data_dir, "book_lines"), *_dirs(spark, "stream_words"))


def streaming_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_customer_totals(spark, table_path(data_dir, "purchases"), *_dirs(spark, "stream_totals"))


def streaming_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_weekly_chart(spark, table_path(data_dir, "ratings"), *_dirs(spark, "stream_weekly_chart"))


# Reference SQL (DuckDB dialect) over views named after the stored tables.
WEEKLY_CHART_SQL = """
WITH weeks AS (SELECT date_trunc('week', make_timestamp(rated_at * 1000000))::DATE AS week_start, item_id, COUNT(*) AS n
               FROM ratings GROUP BY ALL)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM weeks QUALIFY rank <= 10
"""
