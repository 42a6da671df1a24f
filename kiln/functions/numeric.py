"""Exact arithmetic helpers: decimal means, half-up rounding and rates.

Floating-point sums depend on the order rows meet, so a plain ``avg`` of
doubles can differ between two runs of the same query once partitioning
changes. Means here are taken over decimals (each double read as its
shortest decimal text) and are therefore exact and repeatable; only the
final value is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to read measures as decimals: ten integer and eight
# fractional digits; a reading with more fractional digits is rounded there.
MEASURE_DECIMAL = "decimal(18,8)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: Column | str) -> Column:
    """Mean of a double column computed over decimals; returns a decimal aggregate.

    Only for finite values: NaN and infinities have no decimal form.
    """
    return F.avg(_c(c).cast(MEASURE_DECIMAL))


def exact_mean_double(c: Column | str) -> Column:
    return exact_mean(c).cast("double")


def round_half_up(c: Column | str, digits: int | None) -> Column:
    """Half-up rounding of a double taken as its shortest decimal text, or of a decimal; without digits, none."""
    if digits is None:
        return _c(c)
    return F.round(_c(c), digits).cast("double")


def rate_pct(part: Column | str, whole: Column | str, empty: float | None = None) -> Column:
    """``100 * part / whole`` rounded half-up to one decimal, exactly.

    Computed in integers: ``floor((2000 * part + whole) / (2 * whole)) / 10``
    is the half-up rounding of ``1000 * part / whole`` for non-negative
    counts. ``empty`` is returned when ``whole`` is 0.
    """
    num = _c(part).cast("long") * F.lit(2000) + _c(whole).cast("long")
    den = _c(whole).cast("long") * F.lit(2)
    # Integer division of longs: the remainder is exact, so the quotient is too.
    tenths = F.round((num - num % den) / den)
    value = tenths / F.lit(10.0)
    fallback = F.lit(None).cast("double") if empty is None else F.lit(float(empty))
    return F.when(_c(whole) == 0, fallback).otherwise(value)
