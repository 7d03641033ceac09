"""Build a table from records held by the caller.

The records are consumed lazily in bounded chunks; each chunk is appended to a
Parquet table in the session's shared folder, so the driver never holds more
than one chunk and the resulting table is read back as an ordinary scan whose
lineage does not pin the records in memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skein.session import new_run_dir


def rows_to_table(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: T.StructType,
    chunk_rows: int = 50_000,
    path: str | None = None,
) -> DataFrame:
    """Append ``records`` (tuples in column order) to a table with the declared
    ``schema`` and return it.  Nulls, repeats and strings are kept as given."""
    target = path or new_run_dir(spark, "records")
    it = iter(records)
    wrote = False
    while True:
        chunk = list(itertools.islice(it, chunk_rows))
        if not chunk and wrote:
            break
        spark.createDataFrame(chunk, schema=schema).write.mode("append").parquet(target)
        wrote = True
        if len(chunk) < chunk_rows:
            break
    return spark.read.schema(schema).parquet(target)
