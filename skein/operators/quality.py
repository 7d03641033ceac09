"""Cleaning raw records into a table plus a quarantine.

A rule set is an ordered list of ``(reason, condition)`` pairs; a row is
rejected with the first reason whose condition holds, and accepted otherwise,
so no row is both.  Unless told otherwise, accepted rows are de-duplicated on all
columns (an aggregate with map-side partial de-duplication, so a row repeated millions of
times is collapsed inside the tasks that read it) and written as a table,
optionally partitioned; rejected rows are written with their reason.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def reject_reason(rules: list[tuple[str, Column]]) -> Column:
    """First matching reason, or null when the row passes every rule."""
    expr = F.lit(None).cast("string")
    for reason, cond in reversed(rules):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def split_by_rules(df: DataFrame, rules: list[tuple[str, Column]], columns: list[str] | None = None,
                   distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; both keep the input ``columns`` (all by default).
    Accepted rows are de-duplicated if ``distinct``; rejected ones carry an extra
    ``reason`` column."""
    cols = columns or df.columns
    tagged = df.withColumn("_reason", reject_reason(rules))
    accepted = tagged.where(F.col("_reason").isNull()).select(cols)
    accepted = accepted.dropDuplicates() if distinct else accepted
    rejected = tagged.where(F.col("_reason").isNotNull()).select(*cols, F.col("_reason").alias("reason"))
    return accepted, rejected


@dataclass
class IngestResult:
    """Where the rows went, and their schemas: a table without any row has no
    file to infer one from."""

    accepted_path: str
    quarantine_path: str
    accepted_schema: T.StructType
    quarantine_schema: T.StructType

    def accepted(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        df = spark.read.schema(self.accepted_schema).parquet(self.accepted_path)
        return df.select(columns) if columns else df

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.quarantine_schema).parquet(self.quarantine_path)


def ingest(
    df: DataFrame,
    rules: list[tuple[str, Column]],
    out_dir: str,
    partition_by: dict[str, Column] | None = None,
    columns: list[str] | None = None,
    distinct: bool = True,
) -> IngestResult:
    """Apply ``rules``, write accepted rows to ``out_dir/accepted`` (partitioned
    by the derived columns in ``partition_by``) and rejected rows to
    ``out_dir/quarantine``.  Both writes replace earlier output of a failed
    attempt at the same folder, so a rerun is safe."""
    accepted, rejected = split_by_rules(df, rules, columns, distinct)
    acc_path = os.path.join(out_dir, "accepted")
    q_path = os.path.join(out_dir, "quarantine")
    writer_df = accepted
    if partition_by:
        writer_df = accepted.withColumns(partition_by).sortWithinPartitions(*partition_by.keys())
        writer_df.write.mode("overwrite").partitionBy(*partition_by.keys()).parquet(acc_path)
    else:
        writer_df.write.mode("overwrite").parquet(acc_path)
    rejected.write.mode("overwrite").parquet(q_path)
    return IngestResult(acc_path, q_path, writer_df.schema, rejected.schema)


def year_of_epoch_seconds(c: Column) -> Column:
    """UTC calendar year of a Unix-seconds column, independent of the session
    time zone."""
    return F.year(F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int")))


def week_of_epoch_seconds(c: Column) -> Column:
    """The Monday (UTC) of a Unix-seconds column; day 0 was a Thursday."""
    days = F.floor(c / F.lit(86400))
    return F.date_from_unix_date((F.floor((days + 3) / F.lit(7)) * 7 - 3).cast("int"))


def year_of_yyyymmdd(c: Column) -> Column:
    """Year of an integer ``yyyymmdd`` date."""
    return F.floor(c / F.lit(10000)).cast("int")
