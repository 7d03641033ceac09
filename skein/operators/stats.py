"""Grouped statistics: means, value counts, minima and exact totals.

All of them are single ``groupBy`` aggregations, so Spark computes a partial
aggregate in each input task and shuffles only one row per key and task; a
key that holds a third of all rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.numeric import exact_mean, exact_mean_rounded, round_half_away, tenths_c_to_f


def mean_by(
    df: DataFrame, key: str, value: str, out: str = "mean", places: int | None = None
) -> DataFrame:
    """Mean of the non-null ``value`` per non-null ``key``.

    The sum is kept as an exact long and divided once, so the result does not
    depend on partitioning.  With ``places`` the mean is rounded halves away
    from zero, using exact integer arithmetic.  A key whose values are all null
    gets a null mean."""
    agg = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(F.col(value).cast("long")).alias("_s"), F.count(value).alias("_n"))
    )
    mean = exact_mean(F.col("_s"), F.col("_n")) if places is None else exact_mean_rounded(F.col("_s"), F.col("_n"), places)
    return agg.select(F.col(key), mean.alias(out))


def value_counts(df: DataFrame, col: str, out: str = "n", ordered: bool = True) -> DataFrame:
    """Rows per distinct value of ``col`` (null is a value of its own).
    With ``ordered`` the rows come back by value ascending, null first."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.col(col).asc_nulls_first()) if ordered else counts


def _measure_match(measure: Column, kind: str, match: str) -> Column:
    if match == "equals":
        return measure == F.lit(kind)
    if match == "contains":
        return measure.contains(kind)
    raise ValueError(f"match must be 'equals' or 'contains', not {match!r}")


def min_reading(
    df: DataFrame,
    station: str = "station_id",
    measure: str = "measure",
    value: str = "value",
    kind: str = "TMIN",
    match: str = "equals",
    out: str = "min_value",
) -> DataFrame:
    """Smallest non-null ``value`` per ``station`` among rows whose measure
    equals (or, with ``match='contains'``, contains) ``kind``.  The measure
    filter is a plain column predicate, so it is pushed into the scan."""
    kept = df.where(_measure_match(F.col(measure), kind, match) & F.col(value).isNotNull())
    return kept.groupBy(station).agg(F.min(value).alias(out))


def min_temperature_f(
    df: DataFrame,
    station: str = "station_id",
    measure: str = "measure",
    value: str = "value",
    kind: str = "TMIN",
    match: str = "equals",
    places: int = 2,
    ordered: bool = True,
    out: str = "temp_f",
) -> DataFrame:
    """:func:`min_reading` converted from tenths of °C to °F after the minimum
    (the conversion is increasing, so the minimum is the same reading) and
    rounded; optionally coldest first, ties by station."""
    mins = min_reading(df, station, measure, value, kind, match, out="_m")
    res = mins.select(F.col(station), round_half_away(tenths_c_to_f(F.col("_m")), places).alias(out))
    return res.orderBy(F.col(out).asc_nulls_first(), F.col(station)) if ordered else res


def total_by(
    df: DataFrame,
    key: str,
    amount: str,
    out: str = "total",
    places: int | None = None,
    as_double: bool = True,
) -> DataFrame:
    """Exact sum of the non-null ``amount`` per ``key``.

    Amounts are summed as decimals, so the total is independent of row order
    and partitioning; it is then optionally rounded (halves away from zero, on
    the exact decimal) and returned as a double.  All-null keys give null."""
    dec = F.col(amount).cast("decimal(38,10)") if dict(df.dtypes)[amount] in ("float", "double") else F.col(amount)
    total = F.sum(dec)
    if places is not None:
        total = F.round(total, places)
    if as_double:
        total = total.cast("double")
    return df.groupBy(key).agg(total.alias(out))
