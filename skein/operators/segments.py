"""Customer segments by k-means on standardised features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage

#: Starts of which the closest fit is taken, and turns until the centres have settled.
STARTS, TURNS = 4, 50


def standardised(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """``df`` with each feature shifted and scaled to mean 0 and deviation 1; one
    that never differs becomes 0."""
    df = df.withColumns(features)
    stats = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in features for f in (F.avg, F.stddev_pop)]).first()
    return df.withColumns({c: (F.col(c) - F.lit(stats[f"avg_{c}"])) / F.lit(stats[f"stddev_pop_{c}"] or 1.0)
                           for c in features})


def _nearest(centres: list[list[float]], names: list[str]) -> Column:
    """Struct of the squared distance to the nearest centre and its number from 1."""
    return F.array_min(F.array(*[
        F.struct(sum((F.col(n) - F.lit(x)) ** 2 for n, x in zip(names, centre, strict=True)).alias("distance"),
                 F.lit(number).alias("segment")) for number, centre in enumerate(centres, 1)]))


def _first_centres(points: DataFrame, names: list[str], k: int) -> list[list[float]]:
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(points)
    fits = [KMeans(k=k, seed=seed, maxIter=TURNS).fit(vectors) for seed in range(STARTS)]
    return [c.tolist() for c in min(fits, key=lambda m: m.summary.trainingCost).clusterCenters()]


def segments(df: DataFrame, features: dict[str, Column], k: int) -> DataFrame:
    """``df`` with a column ``segment`` from 1 to ``k``: the number of the nearest
    centre.  All numbers occur when the rows have at least ``k`` different features;
    a segment that would stay empty starts anew at the row farthest from its centre."""
    own = df.columns
    names = [f"feature_{n}" for n in features]
    points = cut_lineage(standardised(df, dict(zip(names, features.values(), strict=True))))
    if points.isEmpty():
        return df.withColumn("segment", F.lit(1))
    centres = _first_centres(points, names, k)
    for _ in range(TURNS):
        placed = points.withColumn("near", _nearest(centres, names))
        means = [list(r)[1:] for r in placed.groupBy("near.segment").agg(*[F.avg(n) for n in names])
                 .orderBy("segment").collect()]  # at most k rows
        settled = len(means) == len(centres) and all(
            abs(a - b) < 1e-4 for old, new in zip(centres, means, strict=True) for a, b in zip(old, new, strict=True))
        if len(means) < k:
            far = points.withColumn("near", _nearest(means, names)).orderBy(F.col("near.distance").desc(), *names).first()
            if far.near.distance > 1e-12:
                means.append([far[n] for n in names])
                settled = False
        if settled:
            break
        centres = means
    return points.select(*own, _nearest(centres, names)["segment"].alias("segment"))
