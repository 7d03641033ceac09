"""Approximate counting in bounded memory, with Spark's own sketches.

Frequent items come from the frequent-items sketch behind ``approx_top_k``: it
counts a fixed number of keys whatever the input holds, in every task and in
the merged result.  Its counts are never too low, and too high by at most 3.5
rows in as many as its table has places.  Distinct counting uses theta
sketches, which are exact below their nominal size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKETCH_ERROR = 3.5


def _frequent(df: DataFrame, key: str, k: int, error: float) -> DataFrame:
    """Up to ``k`` keys with ``n_est``, at most ``error`` x N below the true
    count and never above it, and N as ``n_rows``."""
    tracked = max(k, math.ceil(_SKETCH_ERROR / error))
    one = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"), F.count("*").alias("n_rows"))
    surplus = F.floor(F.col("n_rows") * error)
    return (one.select("n_rows", F.explode("top").alias("t"))
            .select(F.col("t.item").alias(key), F.greatest(F.col("t.count") - surplus, F.lit(0)).cast("long").alias("n_est"),
                    "n_rows"))


def approx_top_k(df: DataFrame, key: str, k: int = 10, error: float = 0.001) -> DataFrame:
    """The ``k`` keys with the largest estimated counts (ties by smaller key).
    Where no key stands out, any others fill the list; their counts are below
    the error, so they are estimated as 0."""
    found = _frequent(df, key, k, error).select(key, "n_est")
    fill = df.select(key).where(F.col(key).isNotNull()).distinct().limit(2 * k).select(key, F.lit(0).cast("long").alias("n_est"))
    return (found.union(fill).groupBy(key).agg(F.max("n_est").alias("n_est"))
            .orderBy(F.col("n_est").desc(), F.col(key).asc()).limit(k))


def approx_frequent(df: DataFrame, key: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Every key with true count >= support x N, none below (support - error) x N,
    each with an estimate within error x N below its true count."""
    found = _frequent(df, key, math.ceil(1 / (support - error)), error)
    return found.where(F.col("n_est") >= (support - error) * F.col("n_rows")).select(key, "n_est")


def approx_distinct_by(df: DataFrame, key: str, value: str, lg_nom_entries: int = 12, out: str = "n_est") -> DataFrame:
    """Estimated distinct ``value`` per ``key`` from a theta sketch; exact up to
    2**lg_nom_entries distinct values, relative error about 1/sqrt(2**lg)
    beyond (1.6% for the default)."""
    return df.groupBy(key).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nom_entries)).cast("long").alias(out))
