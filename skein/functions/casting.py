"""Tolerant field access and casts for parsing delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_at(parts: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, or null when the array is
    shorter; never raises under ANSI mode."""
    return F.get(parts, index)


def tolerant_cast(c: Column, type_name: str) -> Column:
    """Cast that yields null instead of failing on empty or non-numeric text."""
    return F.nullif(c, F.lit("")).try_cast(type_name)
