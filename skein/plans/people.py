"""Jobs over the people table: projections, filters, SQL over a view, age
statistics and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.quality import ingest
from skein.operators.stats import mean_by, value_counts
from skein.session import new_run_dir
from skein.sources.tables import read_table

PEOPLE_VIEW = "people"

# Rows of a registered people view whose age lies in a bound, inclusive range.
TEENAGERS_SQL = "SELECT user_id, name, age, friends FROM people WHERE age BETWEEN :lo AND :hi"
# Rows of a registered people view with one user id.
POINT_LOOKUP_SQL = "SELECT user_id, name, age, friends FROM people WHERE user_id = :id"


def people(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "people", columns)


def people_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every person row, repeats and nulls kept."""
    return people(spark, data_dir, ["name"])


def people_under_21(spark: SparkSession, data_dir: str, age_limit: int = 21) -> DataFrame:
    """People rows with age strictly below ``age_limit`` (null ages excluded)."""
    return people(spark, data_dir).where(F.col("age") < F.lit(age_limit))


def people_age_plus_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's name with their age plus ten."""
    return people(spark, data_dir, ["name", "age"]).select("name", (F.col("age") + F.lit(10)).cast("int").alias("age_plus_10"))


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per age (null age included), ordered by age, null first."""
    return value_counts(people(spark, data_dir, ["age"]), "age", "n", ordered=True)


def teenagers_sql(spark: SparkSession, data_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged ``lo`` to ``hi`` inclusive, answered with SQL text over a
    registered view with bound parameters."""
    people(spark, data_dir).createOrReplaceTempView(PEOPLE_VIEW)
    return spark.sql(TEENAGERS_SQL, args={"lo": lo, "hi": hi})


def people_point_lookup(spark: SparkSession, data_dir: str, user_id: int = 1000000001) -> DataFrame:
    """People rows with the given id, through SQL with a bound parameter."""
    people(spark, data_dir).createOrReplaceTempView(PEOPLE_VIEW)
    return spark.sql(POINT_LOOKUP_SQL, args={"id": user_id})


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friend count per non-null age, unrounded."""
    return mean_by(people(spark, data_dir, ["age", "friends"]), "age", "friends", out="friends_avg")


def friends_by_age_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friend count per age rounded to two places, ordered by age."""
    return mean_by(people(spark, data_dir, ["age", "friends"]), "age", "friends", out="friends_avg", places=2).orderBy("age")


def people_rules() -> list:
    """Ordered (reason, condition) rejection rules."""
    return [
        ("null name", F.col("name").isNull()),
        ("null age", F.col("age").isNull()),
        ("null friends", F.col("friends").isNull()),
    ]


def ingest_people(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept rows with name, age and friends present, write them once each
    as a table, and quarantine the rest with their reason."""
    out = out_dir or new_run_dir(spark, "ingest_people")
    res = ingest(people(spark, data_dir), people_rules(), out)
    return res.accepted(spark, ["user_id", "name", "age", "friends"])


# Reference SQL (DuckDB dialect) over a view named after each stored table;
# tests compare the jobs above with these.
PEOPLE_NAMES_SQL = "SELECT name FROM people"
PEOPLE_UNDER_21_SQL = "SELECT user_id, name, age, friends FROM people WHERE age < 21"
PEOPLE_AGE_PLUS_10_SQL = "SELECT name, CAST(age + 10 AS INTEGER) AS age_plus_10 FROM people"
PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, COUNT(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST"
TEENAGERS_REFERENCE_SQL = "SELECT user_id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"
POINT_LOOKUP_REFERENCE_SQL = "SELECT user_id, name, age, friends FROM people WHERE user_id = 1000000001"
FRIENDS_BY_AGE_SQL = """
SELECT age,
       CASE WHEN COUNT(friends) > 0 THEN CAST(SUM(friends) AS DOUBLE) / COUNT(friends) END AS friends_avg
FROM people WHERE age IS NOT NULL GROUP BY age
"""
FRIENDS_BY_AGE_ROUNDED_SQL = """
SELECT age,
       CASE WHEN COUNT(friends) > 0
            THEN CAST((SUM(friends) * 200 + COUNT(friends)) // (2 * COUNT(friends)) AS DOUBLE) / 1e2 END
         AS friends_avg
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""
INGEST_PEOPLE_SQL = """
SELECT DISTINCT user_id, name, age, friends FROM people
WHERE name IS NOT NULL AND age IS NOT NULL AND friends IS NOT NULL
"""
# What a lossless text round trip of the people table reads back.
READ_BACK_PEOPLE_SQL = "SELECT user_id, name, age, friends FROM people"
