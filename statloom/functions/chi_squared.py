"""The chi-squared survival function (upper-tail probability) as a column expression.

It equals the regularised incomplete gamma function Q(a, x) at a = dof / 2, x = statistic / 2.
See formulas 6.1.41, 6.5.29 and 6.5.31 in Abramowitz and Stegun's Handbook of Mathematical
Functions.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import ColumnOrName, as_column

# Shifting the argument up by this amount makes Stirling's series accurate to 1e-12.
_STIRLING_SHIFT = 10


def _log_gamma(a: Column) -> Column:
    z = a + _STIRLING_SHIFT
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    shift_correction = F.log(
        reduce(operator.mul, (a + k for k in range(_STIRLING_SHIFT)))
    )
    return (
        (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series - shift_correction
    )


def chi_squared_upper_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-squared statistic, or 1 if either argument is 0.

    The cost is O(sqrt(dof)), so it scales to tables with billions of rows.
    """
    a = as_column(dof) / 2
    x = as_column(statistic) / 2
    scale = F.exp(a * F.log(x) - x - _log_gamma(a))
    term_indices = F.sequence((10 * F.sqrt(a)).cast("int") + 60, F.lit(1))
    series = F.aggregate(term_indices, F.lit(1.0), lambda acc, k: 1 + acc * x / (a + k))
    continued_fraction = F.aggregate(
        term_indices, F.lit(0.0), lambda acc, k: k * (a - k) / (x - a + 2 * k + 1 + acc)
    )
    return (
        F.when((a <= 0) | (x <= 0), 1.0)
        .when(x < a + 1, 1 - scale * series / a)
        .otherwise(scale / (x - a + 1 + continued_fraction))
    )
