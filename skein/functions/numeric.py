"""Numeric helpers with exact, partition-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Spark's ``round`` rounds the shortest decimal representation of the double
    half-up, which is what a reader of the printed value expects."""
    return F.round(c, places)


def tenths_c_to_f(tenths: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, evaluated in double in
    the order scale by 0.1, multiply by 1.8, add 32."""
    return tenths.cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def exact_mean(total: Column, n: Column) -> Column:
    """Mean from an exact integral ``total`` and a count, with one rounding
    step (the final division); null when ``n`` is 0."""
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def exact_mean_rounded(total: Column, n: Column, places: int) -> Column:
    """``total / n`` rounded to ``places`` decimals, halves away from zero.

    The quotient is formed in exact integer arithmetic, so no intermediate
    rounding can move a value across a half.  ``total`` must be integral, with
    ``|total| * 2 * 10**places`` inside a long (friend counts per age are far
    below that bound)."""
    scale = 10**places
    n_l = n.cast("long")
    num = F.abs(total).cast("long") * F.lit(2 * scale) + n_l
    den = n_l * F.lit(2)
    integral = _exact_div(num, den)
    signed = F.when(total < 0, -integral).otherwise(integral)
    return F.when(n_l > 0, signed.cast("double") / F.lit(float(scale)))


def _exact_div(num: Column, den: Column) -> Column:
    """Floor division of a non-negative long by a positive long, exact."""
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)")
    return (whole / den.cast("decimal(38,0)")).cast("long")
