"""Daily station values from raw readings, and what is built on them: months
against their normal, and a seasonal forecast.

A station, day and measure can have several readings, and corrections arrive
weeks later.  The reading that arrived last counts, whatever its place in the
input; readings that are missing or failed a quality check never do.
"""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.quality import reject_reason

#: Yearly waves of the seasonal model: one peak a year, and two.
WAVES = (1, 2)
#: Days of readings that the shared seasonal curve weighs against a station's own.
PRIOR_DAYS = 10.0


def daily_values(readings: DataFrame, rules: list, measures: dict[str, str]) -> DataFrame:
    """One row per ``station_id`` and ``obs_date`` with a usable reading of one of
    ``measures`` (output column by exact measure name): each measure's value that
    was loaded last, the larger of several loaded at once, else null."""
    usable = readings.where(F.col("measure").isin(*measures) & reject_reason(rules).isNull())
    latest = [F.max(F.when(F.col("measure") == name, F.struct("loaded_at", "value"))).alias(out)
              for name, out in measures.items()]
    days = usable.groupBy("station_id", "obs_date").agg(*latest)
    return days.select("station_id", "obs_date", *[F.col(out)["value"].alias(out) for out in measures.values()])


def monthly_vs_normal(days: DataFrame, value: str) -> DataFrame:
    """``(station_id, month, n_days, mean_high, normal_high)``: the mean of
    ``value`` per month (yyyymm), beside the mean over the same calendar month
    of all years, in which every day weighs the same."""
    months = days.where(F.col(value).isNotNull()).groupBy(
        "station_id", F.floor(F.col("obs_date") / 100).cast("int").alias("month")).agg(
        F.count(value).alias("n_days"), F.sum(F.col(value).cast("double")).alias("total"))
    months = months.withColumn("calendar_month", F.col("month") % 100)
    # A row per station and calendar month: at most a twelfth of a station's months meet in one group.
    normals = months.groupBy("station_id", "calendar_month").agg(
        (F.sum("total") / F.sum("n_days")).alias("normal_high"))
    return months.join(normals, ["station_id", "calendar_month"]).select(
        "station_id", "month", "n_days", (F.col("total") / F.col("n_days")).alias("mean_high"), "normal_high")


def _as_date(yyyymmdd: Column) -> Column:
    return F.to_date(yyyymmdd.cast("string"), "yyyyMMdd")


def _season(date: Column) -> list[Column]:
    """The terms of the seasonal curve on a day: a constant and the waves."""
    turn = F.dayofyear(date) * F.lit(2 * np.pi / 365.25)
    return [F.lit(1.0)] + [wave(turn * k) for k in WAVES for wave in (F.cos, F.sin)]


def _upper(terms: list) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]


def _fitted(products: np.ndarray, targets: np.ndarray, prior: np.ndarray, weight: float) -> np.ndarray:
    """Least-squares terms of each row, drawn towards ``prior`` as if that had
    been seen on ``weight`` days."""
    n = targets.shape[-1]
    squares = np.zeros((len(products), n, n))
    for column, (i, j) in enumerate(_upper(range(n))):
        squares[:, i, j] = squares[:, j, i] = products[:, column]
    pull = weight * np.diag([1.0] + [0.5] * (n - 1))
    return np.linalg.solve(squares + pull, (targets + pull @ prior)[..., None])[..., 0]


def _rows(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=float)


def forecast(days: DataFrame, value: str, cutoff: int, n_days: int = 365) -> DataFrame:
    """``(station_id, obs_date, estimate)`` for the ``n_days`` days after
    ``cutoff`` (yyyymmdd), from each station's values up to that day.

    A station's year is a constant and a few waves, fitted by least squares from
    sums that one aggregation collects.  The curve of all stations together counts
    as ten days of readings, so a station seen for a week only still gets seasons."""
    date = _as_date(F.col("obs_date"))
    past = days.where((F.col("obs_date") <= cutoff) & F.col(value).isNotNull()).select(
        "station_id", F.col(value).cast("double").alias("y"), F.array(*_season(date)).alias("x"))
    terms = len(_season(date))
    sums = past.groupBy("station_id").agg(
        *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"xx{i}{j}") for i, j in _upper(range(terms))],
        *[F.sum(F.col("x")[i] * F.col("y")).alias(f"xy{i}") for i in range(terms)])
    products = [c for c in sums.columns if c.startswith("xx")]
    targets = [c for c in sums.columns if c.startswith("xy")]
    shared = sums.agg(*[F.sum(c) for c in products + targets]).first()
    if shared[0] is None:
        return days.sparkSession.createDataFrame([], "station_id string, obs_date int, estimate double")
    whole = np.array([shared], dtype=float)
    curve = _fitted(whole[:, :len(products)], whole[:, len(products):], np.zeros(terms), 1e-6)[0]

    def station_terms(xx: pa.Array, xy: pa.Array) -> pa.Array:
        return pa.array(list(_fitted(_rows(xx), _rows(xy), curve, PRIOR_DAYS)), pa.list_(pa.float64()))

    fit = F.arrow_udf(station_terms, "array<double>")
    models = sums.select("station_id", fit(F.array(*products), F.array(*targets)).alias("terms"))
    start = datetime.datetime.strptime(str(cutoff), "%Y%m%d").date()
    first, last = (F.lit(start + datetime.timedelta(days=d)) for d in (1, n_days))
    ahead = models.select("station_id", "terms", F.explode(F.sequence(first, last)).alias("date"))
    estimate = sum((F.col("terms")[i] * x for i, x in enumerate(_season(F.col("date")))), F.lit(0.0))
    return ahead.select("station_id", F.date_format("date", "yyyyMMdd").cast("int").alias("obs_date"),
                        estimate.alias("estimate"))
