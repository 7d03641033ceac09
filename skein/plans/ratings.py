"""Jobs over ratings and the title dimension: histograms, popularity, name
lookups, charts, retention, cleaning, histories, approximate counts and learned
recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import recommend
from skein.operators.cohorts import month_of_epoch_seconds, retention
from skein.operators.history import validity_periods
from skein.operators.quality import ingest, year_of_epoch_seconds
from skein.operators.ranking import best_by_group, lookup_names, smallest_name, top_by_count, weighted_means, with_names
from skein.operators.sketches import approx_distinct_by, approx_top_k
from skein.operators.stats import value_counts
from skein.session import new_run_dir
from skein.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "ratings", columns)


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title file's id and title fields only."""
    return read_table(spark, data_dir, "movie_titles", ["item_id", "title"])


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star value (0 and null included), ordered by value, null first."""
    return value_counts(ratings(spark, data_dir, ["rating"]), "rating", "n", ordered=True)


def top_rated_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with most rating rows, ties by smaller id."""
    return top_by_count(ratings(spark, data_dir, ["item_id"]), "item_id", k, "n")


def top_rated_items_named(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """:func:`top_rated_items` with each title's smallest stored title."""
    top = top_rated_items(spark, data_dir, k)
    named = with_names(top, "item_id", titles(spark, data_dir), "item_id", "title", out="name")
    return named.select("item_id", "n", "name").orderBy(F.col("n").desc(), "item_id")


def item_name_lookup(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Smallest stored title of each requested id (default ids 1 to 20), null
    for ids without one; one row per distinct id."""
    wanted = list(range(1, 21)) if ids is None else list(ids)
    ids_df = spark.createDataFrame([(int(i),) for i in wanted], "item_id long")
    return lookup_names(titles(spark, data_dir), ids_df, "item_id", "item_id", "title", out="name")


def best_titles_by_genre(spark: SparkSession, data_dir: str, k: int = 10, weight: float = 50) -> DataFrame:
    """The ``k`` best-liked titles of every genre.  Each title's mean is drawn to
    the overall mean as if ``weight`` users more had given that, so a few high
    ratings don't suffice.  A user's latest valid rating of a title counts."""
    valid = ratings(spark, data_dir).where(F.col("rating").between(1, 5))
    latest = valid.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating"))["rating"].alias("stars"))
    scored = weighted_means(latest, "item_id", "stars", weight).withColumnRenamed("n", "n_raters")
    dim = read_table(spark, data_dir, "movie_titles", ["item_id", "title", "genres"])
    genres = dim.select("item_id", F.explode("genres").alias("genre")).where("genre IS NOT NULL").distinct()
    best = best_by_group(scored.join(genres, "item_id"), "genre",
                         [F.round("score", 6).desc(), F.col("n_raters").desc(), F.col("item_id")], k)
    return with_names(best, "item_id", dim, "item_id", "title", ranked_is_small=False).select(
        "genre", "rank", "item_id", "name", "n_raters", "score")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who started rating in a month rate in each later one."""
    return retention(ratings(spark, data_dir, ["user_id", "rated_at"]), "user_id", month_of_epoch_seconds(F.col("rated_at")))


def title_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per title id with its smallest non-null title, written as a
    table and read back."""
    out = out_dir or new_run_dir(spark, "title_dimension")
    smallest_name(titles(spark, data_dir), "item_id", "title").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rating_rules() -> list:
    """Ordered (reason, condition) rejection rules."""
    return [
        ("null rating", F.col("rating").isNull()),
        ("rating outside 1-5", ~F.col("rating").between(1, 5)),
    ]


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept ratings 1..5, write each distinct row once partitioned by the
    UTC year of ``rated_at``, quarantine the rest with their reason."""
    out = out_dir or new_run_dir(spark, "ingest_ratings")
    res = ingest(ratings(spark, data_dir), rating_rules(), out,
                 partition_by={"year": year_of_epoch_seconds(F.col("rated_at"))})
    return res.accepted(spark, ["user_id", "item_id", "rating", "rated_at"])


def rating_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every user's history with every title as periods of unchanged
    stars, and read it back.  Null stars and stars outside 1 to 5 don't count."""
    out = out_dir or new_run_dir(spark, "rating_history")
    valid = ratings(spark, data_dir).where(F.col("rating").between(1, 5))
    periods = validity_periods(valid, ["user_id", "item_id"], "rating", "rated_at")
    periods.write.mode("overwrite").parquet(out)
    return spark.read.schema(periods.schema).parquet(out)


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 10, error: float = 0.001) -> DataFrame:
    """The ``k`` most-rated titles from a bounded-memory summary; counts are
    within ``error`` x rows of the truth."""
    return approx_top_k(ratings(spark, data_dir, ["item_id"]), "item_id", k, error)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per title (exact up to 4096 raters)."""
    return approx_distinct_by(ratings(spark, data_dir, ["item_id", "user_id"]), "item_id", "user_id", out="raters_est")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS trained on the earlier 90% of rating time, predicting the later
    ratings: ``(user_id, item_id, rating, prediction, baseline)``."""
    return recommend.predict_ratings(ratings(spark, data_dir))


def recommend_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` unseen titles per user from ALS, with titles:
    ``(user_id, item_id, name, score, rank)``."""
    recs = recommend.recommend_unseen(ratings(spark, data_dir), k)
    names = smallest_name(titles(spark, data_dir), "item_id", "title")
    return recs.join(names, "item_id", "left").select("user_id", "item_id", F.col("title").alias("name"), "score", "rank")


# Reference SQL (DuckDB dialect) over views named after the stored tables.
RATING_HISTOGRAM_SQL = "SELECT rating, COUNT(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST"
TOP_RATED_ITEMS_SQL = "SELECT item_id, COUNT(*) AS n FROM ratings GROUP BY item_id ORDER BY n DESC, item_id LIMIT 10"
TOP_RATED_ITEMS_NAMED_SQL = """
WITH top AS (SELECT item_id, COUNT(*) AS n FROM ratings GROUP BY item_id ORDER BY n DESC, item_id LIMIT 10),
     dim AS (SELECT item_id, MIN(title) AS name FROM movie_titles GROUP BY item_id)
SELECT top.item_id, top.n, dim.name FROM top LEFT JOIN dim USING (item_id) ORDER BY top.n DESC, top.item_id
"""
ITEM_NAME_LOOKUP_SQL = """
SELECT r.i AS item_id, MIN(m.title) AS name FROM range(1, 21) AS r(i)
LEFT JOIN movie_titles m ON m.item_id = r.i GROUP BY r.i
"""
TITLE_DIMENSION_SQL = "SELECT item_id, MIN(title) AS title FROM movie_titles GROUP BY item_id"
INGEST_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5"
RATING_HISTORY_SQL = """
WITH moments AS (SELECT user_id, item_id, rated_at, MAX(rating) AS rating FROM ratings
                 WHERE rating BETWEEN 1 AND 5 GROUP BY ALL),
marked AS (SELECT *, LAG(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS before FROM moments),
starts AS (SELECT * FROM marked WHERE before IS DISTINCT FROM rating)
SELECT user_id, item_id, rating, rated_at AS valid_from,
       LEAD(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to FROM starts
"""
BEST_TITLES_BY_GENRE_SQL = """
WITH latest AS (SELECT item_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5
                QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1),
scored AS (SELECT item_id, COUNT(*) AS n_raters,
                  (SUM(rating) + 50 * (SELECT AVG(rating) FROM latest)) / (COUNT(*) + 50) AS score FROM latest GROUP BY item_id),
genres AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM movie_titles),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY round(score, 6) DESC, n_raters DESC, item_id) AS rank
           FROM scored JOIN genres USING (item_id) WHERE genre IS NOT NULL)
SELECT genre, rank, item_id, (SELECT MIN(title) FROM movie_titles m WHERE m.item_id = ranked.item_id) AS name, n_raters, score
FROM ranked WHERE rank <= 10
"""
USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month FROM ratings),
began AS (SELECT user_id, MIN(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, COUNT(*) AS n_users FROM began GROUP BY cohort),
grid AS (SELECT cohort, n_users, CAST(unnest(generate_series(cohort, (SELECT MAX(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
         FROM sizes),
counted AS (SELECT cohort, month, COUNT(*) AS n FROM active JOIN began USING (user_id) GROUP BY ALL)
SELECT cohort, datediff('month', cohort, month) AS months_since, n_users, COALESCE(n, 0) AS n_active,
       COALESCE(n, 0) / n_users AS retention
FROM grid LEFT JOIN counted USING (cohort, month)
"""
# What a lossless text round trip of ratings and of the title fields reads back.
READ_BACK_RATINGS_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings"
READ_BACK_TITLES_SQL = "SELECT item_id, title FROM movie_titles"
