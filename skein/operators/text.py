"""Word and phrase frequencies over text lines.

Tokenizing is a JVM ``split``; counting is ``explode`` + ``groupBy`` with a map-
side partial count, so a line of several thousand words or a hugely frequent
word is pre-aggregated inside the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import ascii_label, tokens
from skein.session import cut_lineage


def explode_tokens(lines: DataFrame, text_col: str = "value", tokenizer: str = "unicode") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(tokens(text_col, tokenizer)).alias("word"))


def word_counts(
    lines: DataFrame,
    text_col: str = "value",
    tokenizer: str = "unicode",
    ordered: bool = False,
) -> DataFrame:
    """``(word, n)`` over all lines; ``ordered`` sorts rarest first, ties by
    word (code point order)."""
    counts = explode_tokens(lines, text_col, tokenizer).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("n", "word") if ordered else counts


def ascii_labels(counts: DataFrame, word_col: str = "word") -> DataFrame:
    """Attach the printable-ASCII ``label`` of each counted word and drop words
    whose label is empty.  Counts are not merged by label."""
    return (
        counts.select(F.col(word_col).alias("word"), ascii_label(word_col).alias("label"), F.col("n"))
        .where(F.col("label") != "")
    )


def neighbour_pairs(lines: DataFrame, text_col: str = "value", tokenizer: str = "unicode") -> DataFrame:
    """``(word1, word2)`` for every two successive words of a line."""
    words = lines.select(tokens(text_col, tokenizer).alias("words")).where(F.size("words") > 1)
    n = F.size("words") - 1
    pairs = F.arrays_zip(F.slice("words", F.lit(1), n).alias("word1"), F.slice("words", F.lit(2), n).alias("word2"))
    return words.select(F.inline(pairs))


def phrases(lines: DataFrame, text_col: str = "value", tokenizer: str = "unicode") -> DataFrame:
    """``(word1, word2, n, lift)`` per distinct pair of successive words: how
    often it occurs, and how much more often than if the words were independent.

    Both margins are sums over the counted pairs, so the text is read once.  A
    word that begins a large share of all pairs is one row of its margin."""
    pairs = cut_lineage(neighbour_pairs(lines, text_col, tokenizer).groupBy("word1", "word2").agg(F.count("*").alias("n")))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    first = pairs.groupBy("word1").agg(F.sum("n").alias("n1"))
    second = pairs.groupBy("word2").agg(F.sum("n").alias("n2"))
    lift = F.col("n") * F.lit(float(total)) / (F.col("n1").cast("double") * F.col("n2"))
    return pairs.join(first, "word1").join(second, "word2").select("word1", "word2", "n", lift.alias("lift"))
