"""Encode feature vectors as standardized numeric features followed by one-hot indicators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from fraudprep.functions.values import quoted
from fraudprep.functions.vectors import NO_POSITION, VectorLayout
from fraudprep.operators.one_hot import IndicatorBlock, OneHotEncoder
from fraudprep.operators.scaling import Scaler
from fraudprep.session import run_concurrently
from fraudprep.sources.folders import list_names


@dataclass(frozen=True)
class FeatureEncoder:
    """A scaler and optional one-hot encoder, fitted on training data and applied to any data."""

    scaler: Scaler
    one_hot: OneHotEncoder | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> "FeatureEncoder":
        """Fit on ``df``, scanning it once for numeric columns and once for categorical columns."""
        transformers = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(df, numeric_cols),
            lambda: (
                OneHotEncoder.fit(df, categorical_cols, len(numeric_cols))
                if categorical_cols
                else None
            ),
        )
        return cls(*transformers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        scaler = Scaler.load(spark, f"{path}/scales")
        if "categories" not in list_names(spark, path):
            return cls(scaler, None)
        return cls(scaler, OneHotEncoder.load(spark, f"{path}/categories"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted parameters as small Parquet tables in a new directory."""
        self.scaler.save(spark, f"{path}/scales")
        if self.one_hot:
            self.one_hot.save(spark, f"{path}/categories")

    @property
    def blocks(self) -> tuple[IndicatorBlock, ...]:
        return self.one_hot.blocks if self.one_hot else ()

    @property
    def numeric(self) -> list[str]:
        return [scale.feature for scale in self.scaler.scales]

    @property
    def categorical(self) -> list[str]:
        return [block.feature for block in self.blocks]

    @property
    def layout(self) -> VectorLayout:
        return VectorLayout(
            len(self.numeric), tuple(block.width for block in self.blocks)
        )

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the standardized ``<feature>_z`` columns and the one-hot encoder's output columns."""
        standardized = self.scaler.standardized()
        df = df.withColumns(
            {f"{name}_z": value for name, value in standardized.items()}
        )
        return self.one_hot.with_positions(df) if self.one_hot else df

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a compact vector described by :attr:`layout`, without refitting."""
        indexed_df = self.one_hot.with_positions(df) if self.one_hot else df
        position_exprs = (
            f"coalesce({name}_position, {NO_POSITION}d)" for name in self.categorical
        )
        vector = array(*self.scaler.standardized().values(), *map(expr, position_exprs))
        return indexed_df.withColumn("features", vector).selectExpr(
            *map(quoted, df.columns), "features"
        )

    def transform_dense(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a dense ``array<double>`` vector."""
        return self.transform(df).withColumn("features", self.layout.dense("features"))
