"""A keyed result table fed by micro-batches of changed rows.

Each micro-batch's changed rows are written to ``<path>/batch=<id>``; writing
is keyed by the batch id, so Structured Streaming's replay of an unfinished
batch after a failure overwrites exactly that batch's output.  Only changed
keys are written per batch.  Reading resolves every key to its row from the
highest batch id (one aggregation, partial per task).  Every so many batches
:meth:`compact` folds the log into a snapshot, so a read covers one snapshot
and the few batches after it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


class KeyedChangeLog:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                 compact_every: int = 50):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every
        #: The stream that feeds the table, once started.
        self.query: StreamingQuery | None = None

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: write this batch's changed rows."""
        batch.select([f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            os.path.join(self.path, f"batch={batch_id}"))
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _read(self, path: str, number: str) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField(number, T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def current(self, after: int | None = None) -> DataFrame:
        """Newest row per key: the last snapshot with every batch after it.
        Batches that a snapshot covers are pruned by their folder names.
        ``after`` leaves out snapshots from that number on."""
        snapshots = self._read(self.path + "_snapshots", "upto")
        if after is not None:
            snapshots = snapshots.where(F.col("upto") < after)
        last = snapshots.agg(F.max("upto")).first()[0]
        last = -1 if last is None else last
        log = self._read(self.path, "batch").where(F.col("batch") > last).union(snapshots.where(F.col("upto") == last))
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col("_v")[v].alias(v) for v in values])

    def compact(self, batch_id: int) -> None:
        """Write the current content as the snapshot up to ``batch_id``, the
        last batch that the stream has completed.  A snapshot that is cut short
        is written again with the same number."""
        self.current(after=batch_id).write.mode("overwrite").parquet(os.path.join(self.path + "_snapshots", f"upto={batch_id}"))
