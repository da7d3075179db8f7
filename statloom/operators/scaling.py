"""Standardisation: z-scores and a reusable feature scaling model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.aggregates import stddev_pop, stddev_samp
from statloom.functions.numbers import finite, number_array
from statloom.operators.joins import with_group_statistics
from statloom.operators.prepare import create_local_dataframe

_MEAN = "__mean"
_STDDEV = "__deviation"
_MODEL_SCHEMA = "position int, mean double, deviation double"

# Up to this width, unrolled expressions use codegen and run several times faster than the
# interpreted ``F.transform``.
_MAX_UNROLLED_WIDTH = 8


def with_zscores(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    output: str = "z",
    population: bool = False,
) -> DataFrame:
    """Add the z-score of each finite value within its group.

    Uses the sample standard deviation unless ``population`` is set. The score is NULL if the
    group is constant or has too few values to compute a standard deviation.
    """
    value = finite(column)
    stddev = stddev_pop(value) if population else stddev_samp(value)
    stats_df = with_group_statistics(
        df, by, F.avg(value).alias(_MEAN), stddev.alias(_STDDEV)
    )
    zscore = F.try_divide(value - F.col(_MEAN), F.col(_STDDEV))
    return stats_df.withColumn(output, zscore).drop(_MEAN, _STDDEV)


@dataclass(frozen=True)
class ScalingModel:
    """Standard scaler holding the mean and sample standard deviation of each feature.

    Feature vectors are numeric arrays. Unlike Spark ML's scaler, the model accepts NULL vectors,
    missing elements and variable lengths. A feature with no finite values has a mean of None; one
    that is constant or has a single value has a standard deviation of 0.
    """

    means: tuple[float | None, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        """Fit the model to the finite values of each feature in a single scan."""
        elements_df = df.select(F.posexplode(column).alias("position", "element"))
        values_df = elements_df.select("position", finite("element").alias("value"))
        return cls._from_table(
            values_df.groupBy("position").agg(
                F.avg("value").alias("mean"),
                F.zeroifnull(stddev_samp("value")).alias("deviation"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls._from_table(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    @classmethod
    def _from_table(cls, stats_df: DataFrame) -> Self:
        rows = sorted(stats_df.collect())
        return cls(
            tuple(row.mean for row in rows), tuple(row.deviation for row in rows)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per 0-based feature ``position``."""
        rows = list(zip(range(len(self.means)), self.means, self.deviations))
        return create_local_dataframe(spark, rows, _MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        self.to_table(spark).coalesce(1).write.parquet(path)

    def transform(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add a column of vectors standardised element-wise as ``(value - mean) / stddev``.

        An element is 0 if the standard deviation is 0, and NULL if the input is not finite or the
        model has no mean for its position.
        """
        means = number_array(self.means, "double")
        stddevs = number_array(self.deviations, "double")

        def scale(element: Column, position: Column) -> Column:
            centred = finite(element) - F.get(means, position)
            stddev = F.get(stddevs, position)
            return F.when(stddev > 0, centred / stddev).when(centred.isNotNull(), 0.0)

        width = len(self.means)
        length = F.array_size(column)
        if not 0 < width <= _MAX_UNROLLED_WIDTH:
            return df.withColumn(output, F.transform(column, scale))
        scaled = F.array(*[scale(F.get(column, i), F.lit(i)) for i in range(width)])
        null_padding = F.array_repeat(F.lit(None), length)
        resized = F.slice(F.concat(scaled, null_padding), 1, length)
        return df.withColumn(output, F.when(length == width, scaled).otherwise(resized))
