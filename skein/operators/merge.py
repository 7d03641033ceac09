"""A keyed totals table maintained by merging batches, safely re-runnable.

Each merge writes the totals of its own batch into a new folder and then adds
one row to a log, so its cost follows the batch and not the table.  Every
``snapshot_every`` merges the folder holds the whole table instead.  Readers
add up the last snapshot and the few folders after it.

A batch id in the log is skipped, so replaying a delivery changes nothing.  A
merge that dies before its log row is written leaves a folder that nobody
reads.  One writer at a time; folders before the last snapshot are history and
may be deleted once no reader uses them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "batch_id string, version long, folder string, snapshot boolean"


class TotalsTable:
    """Per-key running ``total_spent`` (exact decimal, null while every amount
    is null) and ``n_lines`` (row count)."""

    def __init__(self, spark: SparkSession, path: str, key: str = "cust_id", amount_type: str = "decimal(22,2)",
                 snapshot_every: int = 20):
        self.spark = spark
        self.path = path
        self.key = key
        self.amount_type = amount_type
        self.snapshot_every = snapshot_every
        self.schema = T.StructType([
            T.StructField(key, T.LongType()),
            T.StructField("total_spent", T._parse_datatype_string(amount_type)),
            T.StructField("n_lines", T.LongType()),
        ])

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(self.path, "_log"))
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def applied(self, batch_id: str) -> bool:
        return not self._log().where(F.col("batch_id") == str(batch_id)).isEmpty()

    def _live(self) -> tuple[int, list[str]]:
        """The newest version, and the folders that make up the table: never
        more than ``snapshot_every``."""
        log = self._log()
        newest, base = log.agg(F.max("version"), F.max(F.when(F.col("snapshot"), F.col("version")))).first()
        rows = log.where(F.col("version") >= F.lit(base or 0)).select("folder").collect()
        return newest or 0, [os.path.join(self.path, r.folder) for r in rows]

    def _added_up(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(self.key).agg(
            F.sum("total_spent").cast(self.amount_type).alias("total_spent"), F.sum("n_lines").alias("n_lines"))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def current(self) -> DataFrame:
        return self._added_up(self._read(self._live()[1]))

    def merge(self, batch: DataFrame, batch_id: str, amount: str = "amount") -> bool:
        """Merge one batch of raw rows; returns False when ``batch_id`` was
        already applied."""
        if self.applied(batch_id):
            return False
        newest, folders = self._live()
        version = newest + 1
        snapshot = version % self.snapshot_every == 0
        totals = self._added_up(batch.select(
            self.key, F.col(amount).cast(self.amount_type).alias("total_spent"), F.lit(1).cast("long").alias("n_lines")))
        if snapshot:
            totals = self._added_up(self._read(folders).unionByName(totals))
        folder = f"v{version}-{uuid.uuid4().hex}"
        totals.write.parquet(os.path.join(self.path, folder))
        self.spark.createDataFrame([(str(batch_id), version, folder, snapshot)], _LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(os.path.join(self.path, "_log"))
        return True
