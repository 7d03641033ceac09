"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps
with the columns they came with; the last returns the mix.  Every stage's
result is written before the next reads it, so a stage that fails can start
again from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import decontamination, mixing, quality_rules, simhash, suffixes
from skein.session import new_run_dir
from skein.sources.tables import table_path


#: Columns that the stages read.  Others may bear any name, also one that a stage uses.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads under names no stage uses."""
    return docs.toDF(*[c if c in READ else f"_own_{i}" for i, c in enumerate(docs.columns)])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    own = set_aside(docs)
    return quality_rules.judged(own, labels).where("verdict.kept").select(*own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    return simhash.one_per_group(set_aside(docs)).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too.  Characters that a cut splits go
    with it, and so do documents of which nothing but white space is left."""
    text = F.coalesce(F.try_validate_utf8(F.col("stripped.kept").cast("string")),
                      F.regexp_replace(F.make_valid_utf8(F.col("stripped.kept").cast("string")), "�", ""))
    own = set_aside(docs)
    cut = suffixes.without_repeats(own)
    changed = F.col("stripped.n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    cut = cut.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType))
                         .otherwise(F.col("n_chars")))
    return cut.where(~changed | (F.trim("text") != "")).select(*own.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    own = set_aside(docs)
    kept = decontamination.contaminated(own, benchmark).where(~decontamination.leaked())
    return kept.select(*own.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: passages with the shard and the place they belong to."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the mix."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
