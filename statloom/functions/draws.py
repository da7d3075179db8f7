"""Deterministic random draws that depend only on a seed and a row key.

Unlike ``rand`` and ``sample``, they give each row the same value regardless of row order,
partitioning or task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import ColumnOrName

_DOUBLE_BITS = 53

# The probability that a Poisson(1) variable exceeds this is negligible in double precision.
_MAX_POISSON = 18


def seeded_hash(key_cols: Sequence[ColumnOrName], seed: int) -> Column:
    """Return a seeded 64-bit hash of the key columns."""
    return F.xxhash64(F.lit(seed).cast("long"), *key_cols)


def uniform_draw(key_cols: Sequence[ColumnOrName], seed: int) -> Column:
    """Return a double uniformly distributed on ``[0, 1)``."""
    return (
        F.shiftrightunsigned(seeded_hash(key_cols, seed), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )


def poisson_draw(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) draw, the row's count in a bootstrap resample."""
    cdf = list(
        accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON))
    )
    draw = F.when(uniform < cdf[0], 0)
    for count in range(1, _MAX_POISSON):
        draw = draw.when(uniform < cdf[count], count)
    return draw.otherwise(_MAX_POISSON)
