"""Numeric validation helpers and exact arithmetic on counts.

Aggregates ignore NULLs, so the validation helpers replace invalid values with NULL.
"""

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinite values with NULL."""
    number = as_column(value).cast("double")
    # Spark orders NaN above infinity, so this one comparison excludes both.
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with NULL, preserving infinite values."""
    return F.when(~F.isnan(value), as_column(value))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp the value to ``[low, high]``, preserving NULLs."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, low), high))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_exact_fraction(share: float | Fraction) -> Fraction:
    """Convert a proportion in ``[0, 1]`` to a Fraction, so that 0.1 becomes exactly 1/10."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not at {share}.")
    return Fraction(share).limit_denominator(10**9)


def floor_fraction(count: Column, share: float | Fraction) -> Column:
    """Compute ``floor(share * count)`` using overflow-safe integer arithmetic."""
    numerator, denominator = to_exact_fraction(share).as_integer_ratio()
    scaled_quotient = integer_divide(count, denominator) * numerator
    return scaled_quotient + integer_divide(
        count.cast("long") % denominator * numerator, denominator
    )


def quantile_position(count: Column, share: float | Fraction) -> Column:
    """Return the 1-based nearest rank of the ``share`` quantile among ``count`` sorted values."""
    return F.greatest(
        count - floor_fraction(count, 1 - to_exact_fraction(share)), F.lit(1)
    )


def number_array(values: Iterable[float | int | None], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    strings = [str(value) for value in values]
    array = F.split(F.lit(",".join(strings)), ",") if strings else F.array()
    return array.try_cast(f"array<{element_type}>")
