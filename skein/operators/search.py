"""Full-text search over lines with a written word index and BM25 scores.

The index is three tables.  ``postings`` holds, for every word, the lines it
stands in; it is partitioned by a hash of the word and sorted by word, so a search
reads the parts of its own words only.  ``lines`` holds the text of each line and
``totals`` the numbers of lines and words.  Lines are known by a 128-bit digest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import tokens
from skein.session import cut_lineage

PARTS = 64
#: How fast further occurrences of a word lose weight, and how much a line's length matters.
K1, B = 1.2, 0.75


def _part(word):
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def write_index(lines: DataFrame, path: str, text: str = "value") -> None:
    """Index the distinct lines that hold a word."""
    known = (lines.select(F.col(text).alias("line")).distinct()
             .select(F.unhex(F.md5(F.col("line").cast("binary"))).alias("id"), "line", tokens("line").alias("words"))
             .where(F.size("words") > 0))
    known.select("id", "line").write.parquet(os.path.join(path, "lines"))
    known.agg(F.count("*").alias("n_lines"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("n_words")).write.parquet(
        os.path.join(path, "totals"))
    postings = (known.select("id", F.size("words").alias("line_words"), F.explode("words").alias("word"))
                .groupBy("word", "id", "line_words").agg(F.count("*").alias("n")).withColumn("part", _part("word")))
    (postings.repartition("part", F.pmod(F.xxhash64("id"), F.lit(8))).sortWithinPartitions("part", "word")
     .write.partitionBy("part").parquet(os.path.join(path, "postings")))


def search(spark: SparkSession, path: str, phrase: str, k: int = 10) -> DataFrame:
    """``(rank, line, score)``: the ``k`` lines of the index at ``path`` that match
    the words of ``phrase`` best; ties to six places by line.  A phrase without a
    known word finds nothing."""
    wanted = spark.range(1).select(F.explode(F.array_distinct(tokens(F.lit(phrase)))).alias("word")).select(
        "word", _part("word").alias("part")).collect()
    totals = spark.read.parquet(os.path.join(path, "totals")).first()
    schema = "word string, id binary, line_words int, n long, part int"
    postings = spark.read.schema(schema).parquet(os.path.join(path, "postings")).where(
        F.col("part").isin([w.part for w in wanted]) & F.col("word").isin([w.word for w in wanted]))
    holding = {r.word: r["count"] for r in postings.groupBy("word").count().collect()}  # one row per word of the phrase
    rarity = F.lit(0.0)
    for word, d in holding.items():
        rarity = F.when(F.col("word") == word, F.log(F.lit(1 + (totals.n_lines - d + 0.5) / (d + 0.5)))).otherwise(rarity)
    length = F.col("line_words") / F.lit(totals.n_words / max(1, totals.n_lines))
    weight = rarity * (K1 + 1) * F.col("n") / (F.col("n") + K1 * (1 - B) + K1 * B * length)
    scores = cut_lineage(postings.groupBy("id").agg(F.sum(weight).alias("score")))
    rounded = F.round("score", 6)
    # Only lines that reach the k-th best score need their text.
    least = scores.select(rounded.alias("s")).orderBy(F.col("s").desc()).limit(k).agg(F.min("s")).first()[0]
    best = (scores.where(rounded >= F.lit(least)).join(spark.read.parquet(os.path.join(path, "lines")), "id")
            .orderBy(rounded.desc(), "line").limit(k))
    return best.select(F.struct((-rounded).alias("s"), "line", "score").alias("hit")).agg(
        F.array_sort(F.collect_list("hit")).alias("hits")).select(F.posexplode("hits").alias("at", "hit")).select(
        (F.col("at") + 1).alias("rank"), "hit.line", "hit.score")
