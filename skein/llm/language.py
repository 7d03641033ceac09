"""Language identification with hyperdimensional profiles.

Every letter, of any script, has a random vector of +1 and -1.  A trigram's vector binds its
letters by multiplying their vectors, each rotated by its place; a text's
vector bundles (adds) those of its trigrams, and a language's prototype those
of its training texts.  A text speaks the language whose prototype has the
greatest cosine with its vector.

A null text, or one without a letter, is ``und``.  Rows without a language
teach nothing.  With nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import struct_column, text_values
from skein.llm.textbytes import mixed
from skein.sources.tables import table_path

DIMENSIONS = 512
#: A trigram is one number of three code points, each of 21 bits.
_BITS, _LETTER = 21, (1 << 21) - 1
#: Texts whose trigrams are counted together before they are bundled.
_TEXTS_AT_ONCE = 256


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for all else."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.int64)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A random vector of +1 and -1 for every code point, the same in every task."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64(1)
    drawn = mixed(mixed(letters.astype(np.uint64))[:, None] + words * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(drawn.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's distinct letter trigrams, and how often each stands."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), "<u4")
    s = np.concatenate([[0], _lower_letters()[codes], [0]])
    s = s[np.append(True, (s[1:] > 0) | (s[:-1] > 0))]
    if len(s) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.unique((s[:-2] << 2 * _BITS) | (s[1:-1] << _BITS) | s[2:], return_counts=True)


def bundle(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the trigrams' vectors, each as often as it stands."""
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(grams), 8192):
        g = grams[i:i + 8192]
        letters, at = np.unique(np.concatenate([g >> 2 * _BITS, g >> _BITS & _LETTER, g & _LETTER]), return_inverse=True)
        first, second, third = at.reshape(3, -1)
        vectors = letter_vectors(letters)
        bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
        total += counts[i:i + 8192].astype(np.float32) @ bound.astype(np.float32)
    return total


def _bundle_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector per language for all texts of a task."""
    totals: dict[str, np.ndarray] = {}
    waiting: dict[str, list] = {}

    def add(lang: str) -> None:
        grams, counts = (np.concatenate(c) for c in zip(*waiting.pop(lang), strict=True))
        distinct, at = np.unique(grams, return_inverse=True)
        vector = bundle(distinct, np.bincount(at, counts, len(distinct)))
        totals[lang] = totals.get(lang, 0) + np.rint(vector).astype(np.int64)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), text_values(batch["text"]), strict=True):
            waiting.setdefault(lang, []).append(trigrams(text))
            if len(waiting[lang]) == _TEXTS_AT_ONCE:
                add(lang)
        for lang in list(waiting):
            add(lang)
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()),
                                          pa.array([v.tolist() for v in totals.values()], pa.list_(pa.int64()))],
                                         names=["lang", "vector"])


def learn_prototypes(texts: DataFrame) -> dict[str, np.ndarray]:
    """A prototype per value of ``lang``, bundled from all its ``text`` rows.
    Tasks send one vector per language, and so much reaches the driver."""
    parts = (texts.where("lang IS NOT NULL").select("lang", "text")
             .mapInArrow(_bundle_languages, "lang string, vector array<long>"))
    sums = parts.select("lang", F.posexplode("vector").alias("at", "n")).groupBy("lang", "at").agg(F.sum("n").alias("n"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "n")))["n"].alias("vector")).collect()
    return {r["lang"]: np.array(r["vector"], np.float32) for r in sorted(rows, key=lambda r: r["lang"])}


def language(text: Column | str, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of a text's predicted language and the cosine with its prototype
    (0 when it is negative)."""
    names = list(prototypes)
    matrix = np.stack([v / max(np.linalg.norm(v), 1e-9) for v in prototypes.values()]) if names else None

    def predict(texts: pa.Array) -> list[list]:
        langs, scores = [], []
        for raw in text_values(texts):
            grams, counts = trigrams(raw)
            if matrix is None or not len(grams):
                langs.append("und")
                scores.append(0.0)
                continue
            vector = bundle(grams, counts)
            cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            best = int(np.argmax(cosines))
            langs.append(names[best])
            scores.append(min(1.0, max(0.0, float(cosines[best]))))
        return [langs, scores]

    return struct_column("lang_pred string,score double", predict, text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  A fifth of the documents, chosen
    by a checksum of their id, is held out of the learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    prototypes = learn_prototypes(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language("text", prototypes).alias("found"))
            .select("doc_id", "held_out", "found.*"))
