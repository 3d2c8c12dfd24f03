"""Guarded ratios with half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round the double ``x * 10**digits`` half to even, then scale back.

    ``rint`` rounds a double to the nearest integer with ties to even, so 6.25
    becomes 6.2.  Spark's ``round`` and ``bround`` work on decimals and can
    disagree with this on values that are not exactly representable.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def guarded_ratio(numerator: Column, denominator: Column, digits: int,
                  percent: bool = False) -> Column:
    """``numerator / denominator`` (times 100 for a percentage), rounded; 0.0
    when the denominator is not positive.

    The ``when`` guard keeps ANSI mode from raising on division by zero.
    """
    x = numerator.cast("double") / denominator.cast("double")
    if percent:
        x = x * F.lit(100.0)
    return F.when(denominator > 0, round_half_even(x, digits)).otherwise(F.lit(0.0))
