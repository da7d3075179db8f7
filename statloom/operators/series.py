"""Daily time series: deduplication by version and alignment by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the highest ``version`` of each key, preserving NULL values.

    Partial aggregation means each task shuffles one row per key, however many duplicates it has.
    """
    return df.groupBy(*keys).agg(
        *[F.max_by(name, version).alias(name) for name in columns]
    )


def align_with_base(
    series_df: DataFrame,
    base_df: DataFrame,
    key: str,
    date: str,
    members: DataFrame | None = None,
) -> DataFrame:
    """Align each series to the dates of a base series, filling gaps with NULL.

    Dates missing from the base are dropped. ``members`` lists keys to include even if they have
    no rows. Only the missing rows are generated, and existing series rows are not shuffled if the
    base is small enough for Spark to broadcast.
    """
    key_dates_df = series_df.select(key, date)
    if members is not None:
        key_dates_df = key_dates_df.unionByName(
            members.select(key), allowMissingColumns=True
        )
    # Each collected set is bounded by the number of calendar days, not by the base's row count.
    base_dates = base_df.agg(F.collect_set(date)).scalar()
    gaps_df = (
        key_dates_df.groupBy(key)
        .agg(F.collect_set(date).alias(date))
        .select(key, F.explode(F.array_except(base_dates, date)).alias(date))
    )
    aligned_df = series_df.unionByName(gaps_df, allowMissingColumns=True).join(
        base_df, date
    )
    return aligned_df.select(key, *base_df.columns, *series_df.drop(key, date).columns)
