"""Exact arithmetic on counts.

Means in the reports are integer sums over integer counts. Rounding a double
quotient (or a decimal quotient already rounded to a few places) can round
the wrong way, so ``rounded_ratio`` rounds half away from zero with integer
arithmetic only: floor((2*a*10^d + b) / (2*b)) / 10^d for a >= 0, b > 0.
Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor(x / y) for x >= 0, y > 0, as decimal(38,0).

    x - pmod(x, y) is a multiple of y, so the decimal quotient is an exact
    integer whatever scale Spark gives the division.
    """
    x = numerator.cast(_WIDE)
    y = denominator.cast(_WIDE)
    return ((x - F.pmod(x, y)) / y).cast(_WIDE)


def rounded_ratio(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """a / b (a >= 0) rounded half away from zero to ``digits`` places, as double; NULL when b = 0."""
    a = _col(numerator).cast(_WIDE)
    b = _col(denominator).cast(_WIDE)
    scale = 10 ** digits
    whole = int_div(a * F.lit(2 * scale).cast(_WIDE) + b, b * F.lit(2).cast(_WIDE))
    return F.when(b > 0, whole.cast("double") / F.lit(float(scale)))


def rounded_whole(numerator: Column | str, denominator: Column | str) -> Column:
    """a / b rounded half away from zero to a whole number, as bigint; NULL when b = 0."""
    a = _col(numerator).cast(_WIDE)
    b = _col(denominator).cast(_WIDE)
    return F.when(b > 0, int_div(a * F.lit(2).cast(_WIDE) + b, b * F.lit(2).cast(_WIDE)).cast("bigint"))


def ratio_key(numerator: Column | str, denominator: Column | str) -> Column:
    """An orderable key, equal for equal fractions and increasing with a / b.

    (a div b, ((a mod b) * 10^18) div b) orders fractions exactly whenever the
    product of two denominators stays below 10^18, which holds for counts.
    """
    a = _col(numerator).cast(_WIDE)
    b = _col(denominator).cast(_WIDE)
    whole = int_div(a, b)
    part = int_div((a - whole * b) * F.lit(10 ** 18).cast(_WIDE), b)
    return F.struct(whole.alias("whole"), part.alias("part"))
