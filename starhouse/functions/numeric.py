"""Exact decimal arithmetic for marts and typed measures.

Mart means are exact quotients rounded once, half away from zero. Spark's
decimal ``avg`` and ``/`` round the quotient to a fixed scale first, which can
round twice (1 over 202 must give 0.00, not 0.01). These helpers work on whole
numbers instead: q = sign(n) * floor((2|n| + d) / 2d) is n/d rounded half away
from zero, with no intermediate rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for whole non-negative a and positive whole b."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def rounded_div(numerator: Column, denominator: Column, scale: int,
                precision: int = 38) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Both inputs must hold whole numbers (integers or zero-scale decimals).
    NULL or non-positive denominators give NULL.
    """
    n = numerator.cast(WHOLE) * F.lit(10 ** scale).cast(WHOLE)
    d = denominator.cast(WHOLE)
    magnitude = _floor_div((F.abs(n) * 2 + d).cast(WHOLE), (d * 2).cast(WHOLE))
    whole = F.when(d > 0, (F.signum(n).cast(WHOLE) * magnitude).cast(WHOLE))
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (whole * unit).cast(f"decimal({precision},{scale})")


def mean_rounded(total: Column, count: Column, in_scale: int, out_scale: int,
                 factor: int = 1, precision: int = 38) -> Column:
    """factor * total / count, rounded once half away from zero.

    ``total`` is an exact sum with at most ``in_scale`` decimal places (0 for
    integer sums) and ``count`` the number of values summed.
    """
    unscaled = (total * F.lit(10 ** in_scale)).cast(WHOLE) * F.lit(factor).cast(WHOLE)
    return rounded_div(unscaled, count.cast(WHOLE) * F.lit(10 ** in_scale).cast(WHOLE),
                       out_scale, precision)


def _refuse(value: Column, name: str, target: str) -> Column:
    """Fail the job for ``value``.

    The message comes from a higher-order function, which Spark never fuses with the
    steps around it. Otherwise all typed columns of a fact row and the joins before them
    become one method of over 8,000 bytes, which the JVM interprets instead of compiling.
    """
    texts = F.transform(F.array(value.cast("string")), lambda v: F.concat(F.lit(f"value does not fit {name} {target}: "), v))
    return F.raise_error(F.element_at(texts, 1))


def to_decimal(col: Column, precision: int, scale: int, name: str) -> Column:
    """Round a number half away from zero into decimal(precision, scale).

    Doubles round from their shortest decimal rendering (26.92 stays 26.92).
    The job fails when a value does not fit, whatever the session's ANSI
    setting, so an overflow never turns silently into NULL. NaN and infinity are NULL.

    The value is cast once: of a finite number only an overflow leaves NULL.
    """
    target = f"decimal({precision},{scale})"
    finite = F.abs(col.cast("double")) < F.lit(float("inf"))
    return F.coalesce(col.try_cast(target), F.when(finite, _refuse(col, name, target).cast(target)))


def to_int(col: Column, name: str) -> Column:
    """Cast a whole number to int, failing the job on overflow."""
    return F.coalesce(col.try_cast("int"), F.when(col.isNotNull(), _refuse(col, name, "int").cast("int")))
