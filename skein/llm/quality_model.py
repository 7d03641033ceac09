"""Quality classifier trained by co-training on two views of a document.

One classifier reads the text, the other the metadata (source, language and
size).  Labels are few, so over several rounds each classifier labels the
unlabelled documents it is surest of, and the other learns from them.  At the
end, labelled documents that neither has seen calibrate both views and weigh
them against each other; the result scores every document.

Training uses at most ``MAX_GOOD`` good, ``MAX_POOR`` poor and ``MAX_POOL``
unlabelled documents, chosen by a hash of their id.  Null labels count as none.
Without examples of both kinds every document scores 0.5 and is kept.  Null
texts and null metadata are ordinary values.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import struct_column
from skein.llm.linear import Sparse, fit_ordinal, packed_features, sigmoid, text_scores
from skein.sources.tables import table_path

MAX_GOOD, MAX_POOR, MAX_POOL = 1000, 700, 800
ROUNDS = 2
#: A pseudo-label needs this probability, and each round takes so many of either kind at most.
CONFIDENCE, PER_ROUND = 0.95, 500
#: What a pseudo-label weighs against a label.
PSEUDO_IMPORTANCE = 0.5
META_BUCKETS = 1 << 12


def meta_buckets(source: str | None, lang: str | None, n_chars: int | None) -> list[int]:
    """Hashed features of one document's metadata."""
    size = -1 if n_chars is None else int(n_chars).bit_length()
    named = (f"source={source}", f"lang={lang}", f"size={size}", f"lang={lang} size={size}")
    return [zlib.crc32(f.encode()) % META_BUCKETS for f in named]


@dataclass
class QualityModel:
    text: np.ndarray
    meta: np.ndarray
    #: Of the text view, of the metadata view, and a constant.
    blend: np.ndarray


def _learn(view: Sparse, labels: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights, threshold = fit_ordinal(view, (labels > 0.5).astype(np.int64), 2, importance, steps=40)
    return weights, view.dot(weights) - threshold[0]


def co_train(text: Sparse, meta: Sparse, labels: np.ndarray, held_out: np.ndarray) -> QualityModel:
    """``labels``: 1 good, 0 poor, -1 unlabelled.  ``held_out`` rows calibrate."""
    views = [text, meta]
    known = (labels >= 0) & ~held_out
    taught = [np.where(known, labels, -1.0) for _ in views]
    learned = []
    for round_ in range(ROUNDS + 1):
        learned = [_learn(v, t, np.where(known, 1.0, np.where(t >= 0, PSEUDO_IMPORTANCE, 0.0)))
                   for v, t in zip(views, taught, strict=True)]
        if round_ == ROUNDS:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            chance = sigmoid(learned[teacher][1])
            for label, sure in ((1.0, chance), (0.0, 1 - chance)):
                free = np.flatnonzero((labels < 0) & (taught[pupil] < 0) & (sure > CONFIDENCE))
                taught[pupil][free[np.argsort(-sure[free], kind="stable")[:PER_ROUND]]] = label
    scores = np.stack([s for _, s in learned] + [np.ones(len(labels))], axis=1)[held_out]
    target, blend = labels[held_out], np.zeros(3)
    for _ in range(15):  # Newton steps of a logistic regression with a ridge
        p = sigmoid(scores @ blend)
        curve = (scores * (p * (1 - p))[:, None]).T @ scores + np.eye(3)
        blend = blend + np.linalg.solve(curve, scores.T @ (target - p) - blend)
    # The scores had each view's threshold taken off; keep that in the constant.
    shift = [s[0] - v.dot(w)[0] for v, (w, s) in zip(views, learned, strict=True)]
    blend[2] += blend[0] * shift[0] + blend[1] * shift[1]
    return QualityModel(learned[0][0], learned[1][0], blend)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on bounded samples of ``docs`` (doc_id, text, source, lang,
    n_chars) and ``labels`` (doc_id, quality)."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("label"))
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    pool = docs.select("doc_id").where("doc_id IS NOT NULL").join(known, "doc_id", "left_anti")
    picked = (known.where("label = 1").orderBy(*by_hash).limit(MAX_GOOD)
              .union(known.where("label = 0").orderBy(*by_hash).limit(MAX_POOR))
              .union(pool.orderBy(*by_hash).limit(MAX_POOL).select("doc_id", F.lit(-1).alias("label"))))
    features = struct_column("buckets binary,parts binary", packed_features, "text")
    rows = (docs.join(F.broadcast(picked), "doc_id")
            .select("doc_id", "label", "source", "lang", "n_chars", features.alias("f"))
            .select("doc_id", "label", "source", "lang", "n_chars", "f.*").orderBy("doc_id").collect())
    target = np.array([r["label"] for r in rows], np.float64)
    held_out = (target >= 0) & (np.array([zlib.crc32(str(r["doc_id"]).encode()) for r in rows], np.int64) % 4 == 0)
    if any(not ((target == v) & h).any() for v in (0, 1) for h in (held_out, ~held_out)):
        return None
    text = Sparse([np.frombuffer(r["buckets"], np.int32) for r in rows], [np.frombuffer(r["parts"], np.float32) for r in rows])
    found = [np.array(meta_buckets(r["source"], r["lang"], r["n_chars"]), np.int32) for r in rows]
    meta = Sparse(found, [np.ones(len(b), np.float32) for b in found], META_BUCKETS)
    return co_train(text, meta, target, held_out)


def quality(text: Column | str, source: Column | str, lang: Column | str, n_chars: Column | str,
            model: QualityModel | None) -> Column:
    """Struct of the probability that a document is good, of what either view
    adds to it (log-odds), and whether it is more likely good than not."""
    weights = None if model is None else (model.text.astype(np.float32), model.meta, model.blend)

    def score(texts: pa.Array, sources: pa.Array, langs: pa.Array, sizes: pa.Array) -> list:
        if weights is None:
            return [np.full(len(texts), 0.5), np.zeros(len(texts)), np.zeros(len(texts)), np.ones(len(texts), bool)]
        by_text, by_meta, blend = weights
        a = blend[0] * text_scores(texts, by_text)
        b = blend[1] * np.array([by_meta[meta_buckets(*row)].sum() for row in zip(
            sources.to_pylist(), langs.to_pylist(), sizes.to_pylist(), strict=True)], np.float64)
        p = sigmoid(a + b + blend[2])
        return [p, a, b, p >= 0.5]

    return struct_column("quality double,text_view double,metadata_view double,kept boolean", score, text, source, lang,
                         n_chars)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source", "lang", "n_chars")
    model = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.select("doc_id", quality("text", "source", "lang", "n_chars", model).alias("q")).select("doc_id", "q.*")
