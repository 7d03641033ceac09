"""Item-to-item cosine similarity over co-raters.

For a pair of items (a, b) the pair rows are every combination of a rating row
of a and a rating row of b by the same user (repeated rows multiply).  With
x, y the two ratings as doubles:

    sxy = sum of x*y over pair rows where both are non-null
    sxx = sum of x*x over pair rows where x is non-null
    syy = sum of y*y over pair rows where y is non-null
    score = sxy / (sqrt(sxx) * sqrt(syy)), or 0 when that is 0 or null
    n_pairs = pair rows where both ratings are non-null

Because one user's pair rows for (a, b) are the cartesian product of that
user's a-rows and b-rows, every sum factorises into per-(user, item) sums:
sxy = Σ_u Sa·Sb, sxx = Σ_u Qa·Cb, syy = Σ_u Qb·Ca, n_pairs = Σ_u Na·Nb, where
S is the sum of ratings, Q the sum of squares, N the non-null count and C the
row count.  The self-join therefore runs on one pre-aggregated row per
(user, item) instead of every raw rating row, which removes the quadratic blow
up of repeated ratings (a hot title rated many times by one user) before the
shuffle.  Only integer ratings are summed, so the sums are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.operators.pairing import dealt, lower_items


def user_item_stats(ratings: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating") -> DataFrame:
    """One row per (user, item): S, Q, N, C as described in the module doc."""
    r = F.col(rating).cast("double")
    return ratings.groupBy(F.col(user).alias("user"), F.col(item).alias("item")).agg(
        F.coalesce(F.sum(r), F.lit(0.0)).alias("s"),
        F.coalesce(F.sum(r * r), F.lit(0.0)).alias("q"),
        F.count(r).alias("nn"),
        F.count(F.lit(1)).alias("c"),
    )


def corated_pairs(
    ratings: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating"
) -> DataFrame:
    """Every pair of rating rows by one user on two titles, lower id first:
    ``(item1, item2, rating1, rating2)``; nothing is de-duplicated."""
    a = ratings.select(F.col(user).alias("u"), F.col(item).alias("item1"), F.col(rating).alias("rating1"))
    b = ratings.select(F.col(user).alias("u"), F.col(item).alias("item2"), F.col(rating).alias("rating2"))
    return a.join(b, "u").where(F.col("item1") < F.col("item2")).select("item1", "item2", "rating1", "rating2")


def _score(sxy, sxx, syy):
    den = F.sqrt(sxx) * F.sqrt(syy)
    return F.when(den.isNotNull() & (den != 0), sxy / den).otherwise(F.lit(0.0))


def item_cosine(
    ratings: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating"
) -> DataFrame:
    """``(item1, item2, score, n_pairs)`` for every co-rated pair, item1 < item2."""
    by_user = dealt(ratings, ratings.count(), user)
    st = user_item_stats(by_user, user, item, rating).withColumnRenamed("user", "group")
    agg = lower_items(st, ("s", "q", "nn", "c")).groupBy(F.col("lo").alias("item1"), F.col("hi").alias("item2")).agg(
        F.sum(F.col("s_lo") * F.col("s_hi")).alias("sxy"),
        F.sum(F.col("q_lo") * F.col("c_hi")).alias("sxx"),
        F.sum(F.col("q_hi") * F.col("c_lo")).alias("syy"),
        F.sum(F.col("nn_lo") * F.col("nn_hi")).alias("n_pairs"),
    )
    return agg.select("item1", "item2", _score(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
                      F.col("n_pairs").cast("long"))


def anchor_cosine(
    ratings: DataFrame, anchor: int, user: str = "user_id", item: str = "item_id", rating: str = "rating"
) -> DataFrame:
    """``(item_id, score, n_pairs)`` for every title co-rated with ``anchor``.

    The anchor's ratings are summed to one row per rater, which then meets that
    user's other ratings as they are: no sum needs a row per (user, item).  Both
    sides are dealt by user over as many tasks as there are ratings for.
    The score is symmetric, so it equals the item_cosine row of the pair."""
    count = ratings.count()
    a = user_item_stats(dealt(ratings.where(F.col(item) == F.lit(anchor)), count, user), user, item, rating).select(
        "user", "s", "q", "nn", "c")
    r = F.col(rating).cast("double")
    b = dealt(ratings.where(F.col(item) != F.lit(anchor)).select(
        F.col(user).alias("user"), F.col(item).alias("item_id"), r.alias("r")), count, "user")
    agg = a.join(b, "user").groupBy("item_id").agg(
        F.coalesce(F.sum(F.col("s") * F.col("r")), F.lit(0.0)).alias("sxy"),
        F.sum("q").alias("sxx"),
        F.coalesce(F.sum(F.col("r") * F.col("r") * F.col("c")), F.lit(0.0)).alias("syy"),
        F.sum(F.when(F.col("r").isNotNull(), F.col("nn")).otherwise(0)).alias("n_pairs"),
    )
    return agg.select("item_id", _score(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
                      F.col("n_pairs").cast("long"))


def rank_order(score: str = "score", support: str = "n_pairs", key: str = "item_id") -> list:
    """Ranking used by every similar-items result: score rounded to 6 places
    descending, then support descending, then id ascending."""
    return [F.round(F.col(score), 6).desc(), F.col(support).desc(), F.col(key).asc()]


def similar_by_cosine(
    ratings: DataFrame,
    anchor: int,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
    user: str = "user_id",
    item: str = "item_id",
    rating: str = "rating",
) -> DataFrame:
    """Top ``k`` titles by cosine to ``anchor`` with score > min_score and
    n_pairs > min_pairs (both strict, on the unrounded score)."""
    cand = anchor_cosine(ratings, anchor, user, item, rating).where(
        (F.col("score") > F.lit(min_score)) & (F.col("n_pairs") > F.lit(min_pairs))
    )
    return cand.orderBy(*rank_order()).limit(k)


def neighbors_all_anchors(
    pairs: DataFrame, min_score: float = 0.97, min_pairs: int = 50, k: int = 10
) -> DataFrame:
    """For every title, its top ``k`` qualifying cosine neighbours with rank.

    Each qualifying pair is emitted under both of its titles, then ranked per
    title with ``row_number() <= k``.  Spark plans that filter as a partial
    window-group limit before the shuffle, so a title with a huge number of
    qualifying neighbours ships at most k rows per task, not all of them."""
    q = pairs.where((F.col("score") > F.lit(min_score)) & (F.col("n_pairs") > F.lit(min_pairs)))
    ends = F.array(F.struct(F.col("item1").alias("item_id"), F.col("item2").alias("neighbor_id")),
                   F.struct(F.col("item2").alias("item_id"), F.col("item1").alias("neighbor_id")))
    both = q.select(F.inline(ends), "score", "n_pairs")
    w = Window.partitionBy("item_id").orderBy(*rank_order(key="neighbor_id"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("item_id", "neighbor_id", "score", "n_pairs", F.col("rank").cast("int")))
