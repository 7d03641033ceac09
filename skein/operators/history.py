"""Validity periods of a value that changes over time.

Each observation says which value held at one moment.  Runs of equal values
become periods that follow each other without gaps; the last one is open.
Periods are derived from all observations, so one that arrives late takes the
place its time gives it, and may split a period that an earlier run had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(observed: DataFrame, keys: list[str], value: str, at: str) -> DataFrame:
    """``(*keys, value, valid_from, valid_to)``: one row per run of equal
    values; ``valid_to`` is exclusive, and null for the current period.  Of
    several values at one moment the highest counts, so repeated rows and the
    order of rows change nothing."""
    # Repeats are collapsed where they are read; what is left per key is one row for each moment.
    moments = observed.groupBy(*keys, at).agg(F.max(value).alias(value))
    order = Window.partitionBy(*keys).orderBy(at)
    changes = (moments.withColumn("_before", F.lag(value).over(order))
               .where(~F.col(value).eqNullSafe(F.col("_before"))))
    return changes.select(*keys, value, F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"))
