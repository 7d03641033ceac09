"""Column-level building blocks shared by the operators: tokenizers, numeric
conversions with exact rounding, tolerant casts and dimension lookups."""

from skein.functions.numeric import (
    exact_mean_rounded,
    exact_mean,
    round_half_away,
    tenths_c_to_f,
)
from skein.functions.text import (
    ASCII_WORD_SPLIT,
    NON_ASCII,
    UNICODE_WORD_SPLIT,
    WHITESPACE_SPLIT,
    ascii_label,
    tokens,
)
from skein.functions.casting import field_at, tolerant_cast

__all__ = [
    "ASCII_WORD_SPLIT",
    "NON_ASCII",
    "UNICODE_WORD_SPLIT",
    "WHITESPACE_SPLIT",
    "ascii_label",
    "exact_mean",
    "exact_mean_rounded",
    "field_at",
    "round_half_away",
    "tenths_c_to_f",
    "tokens",
    "tolerant_cast",
]
