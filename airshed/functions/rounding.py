"""Rounding that matches decimal rounding of the exact binary value.

``round(x, k)`` in the scoring rules works on the exact value of the double:
12.05 is stored as 12.0500000000000007..., so it rounds up to 12.1, while an
exact half such as 0.125 goes to even.  Spark's ``round`` and ``bround`` round
the decimal text instead and disagree on thousands of inputs.

The recipe below stays in double arithmetic.  ``p = x * 10**k`` may carry a
rounding error; Dekker's exact product (splitting ``x`` with 2**27 + 1) gives
that error ``e`` exactly.  Only when ``p`` lands exactly on a half does the
sign of ``e`` decide the direction; otherwise ``rint`` is already right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, Dekker's splitting constant


def round_exact(x: Column, places: int) -> Column:
    """Round ``x`` to ``places`` decimals by its exact binary value."""
    s = float(10**places)
    p = x * F.lit(s)
    c = x * F.lit(_SPLIT)
    h = c - (c - x)
    e = (h * F.lit(s) - p) + (x - h) * F.lit(s)
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(on_half & (e > 0), fl + F.lit(1.0))
        .when(on_half & (e < 0), fl)
        .otherwise(F.rint(p))
    )
    return rounded / F.lit(s)


def cut_to_integer(x: Column) -> Column:
    """Cut toward zero to a whole number, kept as a double."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def round_half_even(x: Column) -> Column:
    """Round to the nearest integer, exact halves to even, as an int."""
    return F.rint(x).try_cast("int")
