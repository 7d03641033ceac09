"""Quality rules whose cutoffs come with a guarantee.

Five measures of a text (symbols, repeated lines, repeated wording, shouting,
odd word lengths) each reject a document above a cutoff.  Cutoffs are not
guessed: documents labelled good are held out per language, and a cutoff is
taken only if an exact binomial bound shows that it rejects no more than
``MAX_FALSE_REJECTION`` of the good ones.  Cutoffs are tried from the most
lenient on and the first failure ends the search, so one test level serves the
whole ladder; that level is divided by the number of measures and languages.
A language with too few labels for any guarantee gets no cutoff and loses
nothing to these rules.

Fixed limits on length and repetition come first and hold everywhere.  Null,
empty and blank texts have no words and fail them.  Documents without a
language share a stratum of their own.  Labels that are null or whose document
is missing count for nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import struct_column
from skein.llm.textbytes import SubstringHashes, mixed, text_bytes, whole_texts, window_hashes, word_spans
from skein.sources.tables import table_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Share of good documents that one measure may reject, and the chance that any cutoff breaks it.
MAX_FALSE_REJECTION = 0.01
ERROR_LEVEL = 0.05
#: Cutoffs tried for each measure, most lenient first.
LADDERS = {
    "symbol_share": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05],
    "duplicate_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_share": [0.18, 0.15, 0.12, 0.1, 0.08],
    "shouting_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "word_length_excess": [30.0, 20.0, 15.0, 10.0, 8.0, 6.0, 5.0],
}

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LETTER = np.isin(np.arange(256) | 0x20, list(range(97, 123)))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _seen_before(keys: np.ndarray) -> np.ndarray:
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return ~first


def _measure_piece(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    n = len(offsets) - 1
    hashes = SubstringHashes(data)
    solid = ~_SPACE[data]
    starts, ends, owner = word_spans(data, offsets, solid)
    count = lambda flags: np.bincount(owner_of[flags], minlength=n)
    words = np.bincount(owner, minlength=n)
    yield words
    owner_of = np.repeat(np.arange(n), np.diff(offsets))
    yield count(solid & _STARTS_CHARACTER[data])
    yield count(_SYMBOL[data])
    # Lines that hold a word and equal an earlier line of their text.
    newline = data == 10
    cuts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(newline) + 1]))
    cuts = cuts[cuts < len(data)] if len(data) else cuts[:0]
    line_ends = np.append(cuts[1:], len(data))[:len(cuts)]
    line_ends = line_ends - ((line_ends > cuts) & newline[np.maximum(line_ends - 1, 0)]) if len(cuts) else line_ends
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, cuts)
    cuts, line_ends = cuts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(offsets, cuts, "right") - 1
    text_key = mixed(np.arange(1, n + 1, dtype=np.uint64))
    yield np.bincount(line_owner[_seen_before(hashes.of(cuts, line_ends) ^ text_key[line_owner])], minlength=n)
    # Words inside a window that stands more than once in the text.
    covered = np.zeros(len(starts) + 1, np.int64)
    window = window_hashes(hashes.of(starts, ends), WINDOW_WORDS)
    m = len(window)
    if m:
        at = np.flatnonzero(owner[:m] == owner[WINDOW_WORDS - 1:])
        at = at[_repeats(window[at] ^ text_key[owner[at]])]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW_WORDS, -1)
    yield np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=n)
    yield np.bincount(line_owner, minlength=n)
    yield count(_UPPER[data])
    yield count(_LETTER[data])


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    parts = [list(_measure_piece(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))
             for i, j in whole_texts(offsets)]
    return [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * 8


def text_measures(text: Column | str) -> Column:
    """Struct of whole-text counts: words, their characters, symbols, repeated
    lines, words in repeated windows, lines with a word, capitals, letters."""
    return struct_column("n_words long,word_chars long,n_symbols long,n_dup_lines long,n_repeat_words long,"
                         "n_lines long,n_upper long,n_letters long", _measure, text)


def _ratios(m: str) -> dict[str, Column]:
    ratio = lambda a, b: F.coalesce(F.col(f"{m}.{a}") / F.nullif(F.col(f"{m}.{b}"), F.lit(0)), F.lit(0.0))
    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_share": ratio("n_repeat_words", "n_words"),
        "shouting_share": ratio("n_upper", "n_letters"),
        "word_length_excess": F.abs(ratio("word_chars", "n_words") - 5.0),
    }


def base_failed(m: str) -> Column:
    """Too short, or too much of it repeated wording."""
    return (F.col(f"{m}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{m}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{m}.n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of ``k`` or fewer events in ``n`` trials of chance ``p``."""
    i = np.arange(k + 1)
    choose = math.lgamma(n + 1) - np.array([math.lgamma(x + 1) + math.lgamma(n - x + 1) for x in i])
    return float(np.exp(choose + i * math.log(p) + (n - i) * math.log1p(-p)).sum())


def certified_cutoffs(good: DataFrame) -> dict[tuple[str | None, str], float]:
    """Strictest cutoff per ``(lang, measure)`` that provably spares good
    documents.  ``good``: columns ``lang`` and ``measures`` of documents that
    are labelled good.  The driver sees counts per language and cutoff only."""
    ratios = _ratios("measures")
    over = [F.count_if(ratios[name] > cut).alias(f"{name}>{i}") for name, ladder in LADDERS.items()
            for i, cut in enumerate(ladder)]
    counts = good.groupBy("lang").agg(F.count("*").alias("n"), *over).collect()
    level = ERROR_LEVEL / max(1, len(counts) * len(LADDERS))
    cutoffs = {}
    for row in counts:
        for name, ladder in LADDERS.items():
            for i, cut in enumerate(ladder):
                rejected = row[f"{name}>{i}"]
                if rejected > MAX_FALSE_REJECTION * row["n"] or binomial_tail(
                        rejected, row["n"], MAX_FALSE_REJECTION) > level:
                    break
                cutoffs[row["lang"], name] = cut
    return cutoffs


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with struct columns ``measures`` and ``verdict`` (base_failed,
    kept).  ``labels`` has ``doc_id`` and ``quality`` (1: good)."""
    measured = docs.withColumn("measures", text_measures("text"))
    good = (docs.select("doc_id", "lang", text_measures("text").alias("measures"))
            .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
            .where(~base_failed("measures")))
    cutoffs, ratios = certified_cutoffs(good), _ratios("measures")
    rejected = F.lit(False)
    for (lang, name), cut in cutoffs.items():
        rejected = rejected | (F.col("lang").eqNullSafe(F.lit(lang)) & (ratios[name] > cut))
    failed = base_failed("measures")
    return measured.withColumn("verdict", F.struct(failed.alias("base_failed"), (~failed & ~rejected).alias("kept")))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "lang", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judged(docs, labels).select("doc_id", "measures.*", "verdict.*")
