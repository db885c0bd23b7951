"""Standardization of numeric columns using the population standard deviation.

MLlib's ``StandardScaler`` divides the variance by ``n - 1`` and cannot skip missing values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, stddev_pop, when

from fraudprep.functions.values import quoted
from fraudprep.operators.reshape import unpivot_numeric
from fraudprep.sources.tables import create_small_df

_SCALE_SCHEMA = (
    "feature string, vector_position int, value_count bigint, mean double, scale double"
)


class FeatureScale(NamedTuple):
    """Fitted statistics for one feature. Mean and scale are ``None`` if it had no values."""

    feature: str
    vector_position: int
    value_count: int = 0
    mean: float | None = None
    scale: float | None = None

    def standardized(self) -> Column:
        if not self.value_count:
            return lit(None).cast("double")
        return expr(
            f"({quoted(self.feature)} - double('{self.mean!r}')) / double('{self.scale!r}')"
        )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler, holding means and scales in feature order."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler in one pass. Nulls are skipped, and a constant feature gets scale 1."""
        is_constant = F.min("value") == F.max("value")
        stddev = stddev_pop("value")
        stats_df = (
            unpivot_numeric(df, [], features)
            .groupBy("position")
            .agg(
                count("*"),
                when(is_constant, F.min("value")).otherwise(avg("value")),
                when(is_constant | (stddev == 0), 1.0).otherwise(stddev),
            )
        )
        stats_by_position = {position: stats for position, *stats in stats_df.collect()}
        return cls(
            tuple(
                FeatureScale(feature, position, *stats_by_position.get(position, ()))
                for position, feature in enumerate(features)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        rows = spark.read.schema(_SCALE_SCHEMA).parquet(path).collect()
        rows.sort(key=lambda row: row.vector_position)
        return cls(tuple(FeatureScale(*row) for row in rows))

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).write.parquet(path)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as one row per feature, for saving or display."""
        return create_small_df(spark, self.scales, _SCALE_SCHEMA)

    def standardized(self) -> dict[str, Column]:
        """Return a ``(value - mean) / scale`` expression for each feature. Nulls are preserved."""
        return {scale.feature: scale.standardized() for scale in self.scales}

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized value."""
        return df.withColumns(self.standardized())
