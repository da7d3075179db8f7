"""Approximate aggregates with a configurable error and fixed-size state."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import ColumnOrName, as_column, number_array

# The sketch uses half of the allowed rank error; the rest is a margin for merging many sketches.
_RANK_ERROR_MARGIN = 2

# A KLL sketch of size k has a random rank error of about n / k. It is sized so that the allowed
# error is this multiple of n / k. Spark's size limit can reduce the multiple, but never below six.
_STEPS_PER_ERROR = 16
_MAX_SKETCH_SIZE = 65535
_MIN_RANK_ERROR = 0.0001


def approx_distinct(x: ColumnOrName, relative_error: float = 0.04) -> Column:
    """Estimate the distinct count with a relative standard error of at most ``relative_error``.

    The estimate depends only on the set of values, so duplicates and row order do not affect it.
    """
    return F.approx_count_distinct(x, relative_error)


def approx_quantiles(
    x: ColumnOrName, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return approximate quantiles as an array of observed values.

    Each value is within ``rank_error * n`` ranks of the exact quantile.
    """
    if not 0 < rank_error < 1:
        raise ValueError(
            f"The rank error must lie between 0 and 1, not at {rank_error}."
        )
    accuracy = math.ceil(_RANK_ERROR_MARGIN / rank_error)
    return F.percentile_approx(x, number_array(probabilities, "double"), accuracy)


def quantile_sketch(x: ColumnOrName, rank_error: float) -> Column:
    """Build a KLL sketch. Unlike ``approx_quantiles``, it can be merged in later aggregations."""
    return F.kll_sketch_agg_double(
        as_column(x).cast("double"), _sketch_size(rank_error)
    )


def merge_sketches(sketch: ColumnOrName, rank_error: float) -> Column:
    """Merge ``quantile_sketch`` results into a single sketch of all the underlying values."""
    return F.kll_merge_agg_double(sketch, _sketch_size(rank_error))


def _sketch_size(rank_error: float) -> int:
    if not _MIN_RANK_ERROR <= rank_error < 1:
        raise ValueError(
            f"A sketch has a rank error from {_MIN_RANK_ERROR} to below 1, not {rank_error}. "
            "Finer quantiles are cheaper to compute exactly."
        )
    return min(math.ceil(_STEPS_PER_ERROR / rank_error), _MAX_SKETCH_SIZE)
