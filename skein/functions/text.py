"""Tokenizers as Spark column expressions.

Three tokenizers are offered because they genuinely disagree on real text:

* ``whitespace`` cuts at runs of Unicode whitespace, the way Python's
  ``str.split()`` does, keeping case and punctuation on the tokens.
* ``unicode`` lower-cases first, then cuts at runs of characters that are not
  Unicode letters, numbers or ``_`` (so ``²`` and ``½`` stay inside words while
  combining marks and apostrophes separate them).
* ``ascii`` cuts at runs of characters outside ``[A-Za-z0-9_]`` and lower-cases
  the pieces afterwards, so every non-ASCII letter acts as a separator.

All three run inside the JVM (``split`` + ``explode``), so tokenizing stays in
whole-stage code generation and scales with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions (Spark's split/regexp functions use java.util.regex).
# Unicode White_Space plus the information separators U+001C..U+001F, which
# Python also treats as whitespace.
WHITESPACE_SPLIT = r"(?U)[\s\x{1c}-\x{1f}]+"
# Anything that is not a letter (L), a number (N) or the underscore.
UNICODE_WORD_SPLIT = r"[^\p{L}\p{N}_]+"
# Java's default \W: anything outside [A-Za-z0-9_].
ASCII_WORD_SPLIT = r"\W+"
# Characters outside U+0000..U+007F.
NON_ASCII = r"[^\x{00}-\x{7F}]"

TOKENIZERS = ("whitespace", "unicode", "ascii")


def _split_nonempty(text: Column, pattern: str) -> Column:
    return F.filter(F.split(text, pattern), lambda t: t != F.lit(""))


def tokens(text: Column | str, tokenizer: str = "unicode") -> Column:
    """Array of non-empty tokens of ``text`` under the named tokenizer."""
    col = F.col(text) if isinstance(text, str) else text
    if tokenizer == "whitespace":
        return _split_nonempty(col, WHITESPACE_SPLIT)
    if tokenizer == "unicode":
        return _split_nonempty(F.lower(col), UNICODE_WORD_SPLIT)
    if tokenizer == "ascii":
        return F.transform(_split_nonempty(col, ASCII_WORD_SPLIT), F.lower)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def ascii_label(word: Column | str) -> Column:
    """``word`` with every character outside U+0000..U+007F removed."""
    col = F.col(word) if isinstance(word, str) else word
    return F.regexp_replace(col, NON_ASCII, "")
