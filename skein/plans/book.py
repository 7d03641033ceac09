"""Word and phrase frequencies, and search, over the book's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators.search import search, write_index
from skein.operators.sketches import approx_frequent
from skein.operators.text import ascii_labels, explode_tokens, phrases, word_counts
from skein.session import new_run_dir
from skein.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated tokens with case and punctuation kept."""
    return word_counts(lines(spark, data_dir), tokenizer="whitespace")


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words split on anything but Unicode letters, numbers, ``_``."""
    return word_counts(lines(spark, data_dir), tokenizer="unicode")


def word_count_unicode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`word_count_unicode` rarest first, ties by word."""
    return word_counts(lines(spark, data_dir), tokenizer="unicode", ordered=True)


def word_count_ascii_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words split on ASCII non-word characters, lower-cased, rarest first."""
    return word_counts(lines(spark, data_dir), tokenizer="ascii", ordered=True)


def word_ascii_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable ASCII labels of the Unicode word counts, not re-counted."""
    return ascii_labels(word_count_unicode(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str, support: float = 0.001,
                          error: float = 0.0001) -> DataFrame:
    """Words above ``support`` of all tokens, counted in bounded memory."""
    words = explode_tokens(lines(spark, data_dir), tokenizer="unicode")
    return approx_frequent(words, "word", support, error)


def book_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of successive words, with how much more often than by chance they
    stand together."""
    return phrases(lines(spark, data_dir))


def book_search(spark: SparkSession, data_dir: str, phrase: str, k: int = 10, index_dir: str | None = None) -> DataFrame:
    """Index the book's words and find the ``k`` lines that match ``phrase`` best.
    :func:`~skein.operators.search.search` answers more phrases from ``index_dir``."""
    path = index_dir or new_run_dir(spark, "book_index")
    write_index(lines(spark, data_dir), path)
    return search(spark, path, phrase, k)


# Reference SQL (DuckDB dialect, RE2 patterns equivalent to the Java ones).
_TOKENS_SQL = """
WITH tok AS (SELECT unnest(regexp_split_to_array({text}, '{pattern}')) AS word FROM book_lines)
SELECT {word} AS word, COUNT(*) AS n FROM tok WHERE word <> '' GROUP BY 1
"""
WORD_COUNT_WHITESPACE_SQL = _TOKENS_SQL.format(text="value", pattern=r"[\s\p{Z}\x0b\x1c-\x1f\x85]+", word="word")
WORD_COUNT_UNICODE_SQL = _TOKENS_SQL.format(text="lower(value)", pattern=r"[^\p{L}\p{N}_]+", word="word")
WORD_COUNT_UNICODE_SORTED_SQL = WORD_COUNT_UNICODE_SQL + " ORDER BY n, word"
WORD_COUNT_ASCII_SORTED_SQL = _TOKENS_SQL.format(text="value", pattern=r"\W+", word="lower(word)") + " ORDER BY n, word"
WORD_ASCII_LABELS_SQL = f"""
WITH c AS ({WORD_COUNT_UNICODE_SQL})
SELECT word, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS label, n FROM c
WHERE regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') <> ''
"""
BOOK_PHRASES_SQL = r"""
WITH cut AS (SELECT list_filter(regexp_split_to_array(lower(value), '[^\p{L}\p{N}_]+'), lambda w: w <> '') AS w FROM book_lines),
pairs AS (SELECT w[i] AS word1, w[i + 1] AS word2 FROM (SELECT w, unnest(range(1, len(w))) AS i FROM cut)),
counted AS (SELECT word1, word2, COUNT(*) AS n FROM pairs GROUP BY ALL)
SELECT word1, word2, n, n::DOUBLE * SUM(n) OVER () / (SUM(n) OVER (PARTITION BY word1)::DOUBLE * SUM(n) OVER (PARTITION BY word2)) AS lift
FROM counted
"""
# What a lossless text round trip of the book's lines reads back.
READ_BACK_LINES_SQL = "SELECT value FROM book_lines"
