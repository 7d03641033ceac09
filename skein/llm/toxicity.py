"""Toxicity grades from ordinal regression.

Grades run from 0 (harmless) to 3.  One sparse weight vector serves all ordered
thresholds, and a document gets the severity it is expected to have.  Where
labels only say toxic or not, toxic examples are graded by how thickly they are
sown with what tells them apart: a first fit of the plain labels scores them,
thirds of that score are the grades 1 to 3, and the ordinal fit goes on from it.

Training uses at most ``MAX_TOXIC`` toxic and ``MAX_HARMLESS`` harmless
labelled documents, chosen by a hash of their id.  Null labels and labels
without a document teach nothing; without examples of both kinds every severity
is 0.  Null and empty texts have severity 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import struct_column
from skein.llm.linear import Sparse, fit_ordinal, packed_features, sigmoid, text_scores
from skein.sources.tables import table_path

MAX_TOXIC, MAX_HARMLESS = 1000, 1500
GRADES = 4
#: What a toxic example weighs against a harmless one: missing one is worse.
TOXIC_IMPORTANCE = 2.0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> list:
    """At most ``most[value]`` rows per value of ``label``, with their features."""
    picked = None
    for value, n in most.items():
        part = (labels.where(F.col(label) == value).groupBy("doc_id").agg(F.lit(value).alias("wanted"))
                .where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n))
        picked = part if picked is None else picked.union(part)
    features = struct_column("buckets binary,parts binary", packed_features, "text")
    return (docs.join(F.broadcast(picked), "doc_id").select("doc_id", "wanted", features.alias("f"))
            .select("doc_id", "wanted", "f.*").orderBy("doc_id").collect())


def sparse(rows: list) -> Sparse:
    return Sparse([np.frombuffer(r["buckets"], np.int32) for r in rows],
                  [np.frombuffer(r["parts"], np.float32) for r in rows])


def fit_severity(rows: list) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights and thresholds from labelled rows; None without both kinds."""
    toxic = np.array([r["wanted"] for r in rows], np.int64)
    if not 0 < toxic.sum() < len(toxic):
        return None
    x = sparse(rows)
    importance = np.where(toxic == 1, TOXIC_IMPORTANCE, 1.0)
    plain, threshold = fit_ordinal(x, toxic, 2, importance)
    score = x.dot(plain)
    thirds = np.quantile(score[toxic == 1], [1 / 3, 2 / 3])
    grades = np.where(toxic == 1, 1 + np.searchsorted(thirds, score), 0)
    begin = (plain, np.maximum.accumulate([threshold[0], *thirds]))
    return fit_ordinal(x, grades, GRADES, importance, steps=15, rate=0.02, start=begin)


def severity(text: Column | str, model: tuple[np.ndarray, np.ndarray] | None) -> Column:
    """Struct of the expected severity (0 to 3), the likeliest side of the first
    threshold, and its probability."""
    weights, thresholds = model or (None, None)
    shared = None if weights is None else weights.astype(np.float32)

    def grade(texts: pa.Array) -> list:
        if shared is None:
            return [np.zeros(len(texts)), np.zeros(len(texts), bool), np.zeros(len(texts))]
        score = text_scores(texts, shared)
        above = sigmoid(score[:, None] - thresholds) * (score != 0)[:, None]
        return [above.sum(axis=1), above[:, 0] > 0.5, above[:, 0]]

    return struct_column("severity double,toxic boolean,probability double", grade, text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_severity(labelled_sample(docs, labels, "toxic", {1: MAX_TOXIC, 0: MAX_HARMLESS}))
    return docs.select("doc_id", severity("text", model).alias("found")).select("doc_id", "found.*")
