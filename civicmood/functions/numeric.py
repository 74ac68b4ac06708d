"""Rounding and means that give the same digits as the collector's Python code.

Spark's ``round`` rounds half up on the decimal form, Python's ``round`` rounds
the exact binary value half to even; they differ on about one value in twenty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_round(x: Column, digits: int) -> Column:
    """Python's ``round(x, digits)``: nearest to the exact double, ties to even.

    ``a * m`` is split into a float-precision head and a tail so that the
    distance to the half-way point is computed without losing the last bits.
    Negative zero becomes zero.
    """
    m = float(10 ** digits)
    a = F.abs(x)
    f = F.floor(a * m)
    hi = a.cast("float").cast("double")
    err = (hi * m - (f + 0.5)) + (a - hi) * m
    up = (err > 0) | ((err == 0) & (F.pmod(f, F.lit(2)) == 1))
    q = F.when(up, f + 1).otherwise(f).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.signum(x) * q / m + 0.0)


def half_even_round(x: Column, digits: int) -> Column:
    """pandas ``Series.round``: ``rint(x * 10^d) / 10^d`` (ties to even on the product)."""
    m = float(10 ** digits)
    return F.rint(x * m) / m


def thousandths(x: Column) -> Column:
    """A three-decimal score as an exact integer count of thousandths."""
    return F.round(x * 1000.0).cast("long")


def mean_of_thousandths(total: Column, count: Column) -> Column:
    """Mean of three-decimal scores from their integer sum; NULL when count is 0.

    Summing integers makes the mean independent of summation order, so it does
    not change with partitioning.
    """
    return F.when(count > 0, total.cast("double") / count.cast("double") / 1000.0)


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` in doubles; NULL when ``whole`` is 0."""
    return F.when(whole > 0, part.cast("double") * 100.0 / whole.cast("double"))


def exact_score(x: Column) -> Column:
    """A score in [-1, 1] as a decimal, whose sums do not depend on the order of the rows."""
    return x.cast("decimal(18,16)")


def mean_score(x: Column) -> Column:
    """Mean of the non-NULL scores of a group, from their exact sum; NULL if there are none."""
    return F.try_divide(F.sum(exact_score(x)).cast("double"), F.count(x).cast("double"))
