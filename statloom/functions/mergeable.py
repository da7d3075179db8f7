"""User-defined aggregates that support Spark's partial aggregation."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import ColumnOrName, as_column, clamp

# Any function that maps columns to an aggregate expression.
Statistic = Callable[..., Column]

# A variance below this fraction of the mean square is indistinguishable from rounding error.
_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate defined as a function of the row count and the means of per-row terms.

    ``terms`` maps the input columns to per-row terms. ``finish`` receives the count followed by
    the mean of each term; use ``n * mean`` for a sum. Rows with a NULL term are skipped::

        geometric_mean = MergeableAggregate(
            terms=lambda x: [F.log(x)],
            finish=lambda n, mean_log: F.exp(mean_log),
        )
        df.groupBy("store_id").agg(geometric_mean("sales_amount"), F.avg("sales_amount"))

    Like a built-in aggregate, it is partially aggregated before the shuffle. It also supports
    streaming and can be bootstrapped from weighted sums without duplicating rows.

    Set ``shift_invariant`` if adding a constant to a column does not change the result. The
    bootstrap then centres the columns first, since raw moments lose precision far from zero.
    """

    terms: Callable[..., Sequence[Column]]
    finish: Callable[..., Column]
    shift_invariant: bool = False

    def row_terms(self, *columns: ColumnOrName) -> list[Column]:
        """Return the per-row terms as doubles, all set to NULL if any of them is NULL."""
        terms = [term.cast("double") for term in self.terms(*map(as_column, columns))]
        all_non_null = reduce(operator.and_, (term.isNotNull() for term in terms))
        return (
            terms if len(terms) == 1 else [F.when(all_non_null, term) for term in terms]
        )

    def __call__(self, *columns: ColumnOrName) -> Column:
        terms = self.row_terms(*columns)
        return self.finish(F.count(terms[0]), *map(F.avg, terms))


def _product(x: Column, y: Column) -> Column:
    return x.cast("double") * y


def _population_variance(mean_x: Column, mean_xx: Column) -> Column:
    raw_variance = mean_xx - mean_x * mean_x
    return F.when(raw_variance <= mean_xx * _VARIANCE_TOLERANCE, 0.0).otherwise(
        raw_variance
    )


def _correlation(
    n: Column, x: Column, y: Column, xx: Column, yy: Column, xy: Column
) -> Column:
    corr = F.try_divide(
        xy - x * y,
        F.sqrt(_population_variance(x, xx)) * F.sqrt(_population_variance(y, yy)),
    )
    return clamp(corr, F.lit(-1.0), F.lit(1.0))


def _sample_variance(n: Column, x: Column, xx: Column) -> Column:
    return F.try_divide(_population_variance(x, xx) * n, n - 1)


def _skewness(n: Column, x: Column, xx: Column, xxx: Column) -> Column:
    return F.try_divide(xxx - 3 * x * xx + 2 * x**3, _population_variance(x, xx) ** 1.5)


def _excess_kurtosis(
    n: Column, x: Column, xx: Column, xxx: Column, xxxx: Column
) -> Column:
    return (
        F.try_divide(
            xxxx - 4 * x * xxx + 6 * x * x * xx - 3 * x**4,
            _population_variance(x, xx) ** 2,
        )
        - 3
    )


def _make_moment_aggregate(
    max_order: int, finish: Callable[..., Column]
) -> MergeableAggregate:
    """Build a dispersion or shape aggregate from a column's raw moments up to ``max_order``."""
    return MergeableAggregate(
        lambda x: list(accumulate([x] * max_order, _product)),
        finish,
        shift_invariant=True,
    )


mean = MergeableAggregate(lambda x: [x], lambda n, mean_x: mean_x)

# Root mean square (RMS).
quadratic_mean = MergeableAggregate(
    lambda x: [_product(x, x)], lambda n, xx: F.sqrt(xx)
)

# Empirical CDF at ``limit``, which is a column and can therefore vary by row.
share_below = MergeableAggregate(lambda x, limit: [x < limit], lambda n, share: share)
share_at_or_below = MergeableAggregate(
    lambda x, limit: [x <= limit], lambda n, share: share
)

# Population variance, skewness and Pearson correlation for bootstrapping. For plain aggregations,
# Spark's built-in functions and those in ``aggregates`` are more precise.
variance = _make_moment_aggregate(2, lambda n, x, xx: _population_variance(x, xx))
skewness = _make_moment_aggregate(3, _skewness)
correlation = MergeableAggregate(
    terms=lambda x, y: [x, y, _product(x, x), _product(y, y), _product(x, y)],
    finish=_correlation,
    shift_invariant=True,
)

# Maps Spark's built-in aggregates to their mergeable equivalents.
MERGEABLE_FORMS: dict[Statistic, MergeableAggregate] = {
    **dict.fromkeys([F.avg, F.mean], mean),
    **dict.fromkeys(
        [F.variance, F.var_samp], _make_moment_aggregate(2, _sample_variance)
    ),
    **dict.fromkeys(
        [F.std, F.stddev, F.stddev_samp],
        _make_moment_aggregate(2, lambda *args: F.sqrt(_sample_variance(*args))),
    ),
    F.sum: MergeableAggregate(lambda x: [x], operator.mul),
    F.var_pop: variance,
    F.stddev_pop: _make_moment_aggregate(
        2, lambda n, x, xx: F.sqrt(_population_variance(x, xx))
    ),
    F.skewness: skewness,
    F.kurtosis: _make_moment_aggregate(4, _excess_kurtosis),
    F.corr: correlation,
}
