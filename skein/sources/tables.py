"""Declared schemas of the stored tables and a pruning reader for them.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Reading through :func:`read_table` selects the declared columns only,
so the Parquet scan's ``ReadSchema`` holds just what a job asks for and any
later filter is pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "people": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("friends", T.IntegerType()),
        ]
    ),
    "weather_readings": T.StructType(
        [
            T.StructField("station_id", T.StringType()),
            T.StructField("obs_date", T.IntegerType()),
            T.StructField("measure", T.StringType()),
            T.StructField("value", T.FloatType()),
            T.StructField("m_flag", T.StringType()),
            T.StructField("q_flag", T.StringType()),
            T.StructField("s_flag", T.StringType()),
            T.StructField("obs_time", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "purchases": T.StructType(
        [
            T.StructField("cust_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("amount", T.DecimalType(12, 2)),
        ]
    ),
    "ratings": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("rated_at", T.LongType()),
        ]
    ),
    "movie_titles": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("release_date", T.StringType()),
            T.StructField("genres", T.ArrayType(T.StringType())),
        ]
    ),
    "hero_graph_lines": T.StructType([T.StructField("value", T.StringType())]),
    "hero_names": T.StructType(
        [
            T.StructField("hero_id", T.LongType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "book_lines": T.StructType([T.StructField("value", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared column names.

    ``columns`` restricts the scan to those columns (column pruning reaches the
    Parquet reader).  Columns are cast to their declared types, which is a
    no-op for well-typed files and normalises physical type drift otherwise.
    """
    schema = SCHEMAS[name]
    wanted = columns or [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([df[c].cast(types[c]).alias(c) for c in wanted])
