"""One-hot encoding that drops each feature's first category and ignores unknown ones.

The vocabulary is kept as a DataFrame and applied with joins, so it supports any cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, create_map, expr, lit, when

from fraudprep.operators.checkpoints import checkpoint_with_metrics
from fraudprep.operators.joins import Lookup
from fraudprep.operators.key_windows import KeyWindow, row_count, with_key_windows
from fraudprep.operators.reshape import unpivot_as_strings
from fraudprep.sources.tables import create_small_df

_BLOCK_SCHEMA = "block_no int, feature string, start int, width int"


class IndicatorBlock(NamedTuple):
    """One feature's range in the output vector: ``width`` positions beginning at ``start``."""

    block_no: int
    feature: str
    start: int
    width: int


@dataclass(frozen=True)
class OneHotEncoder:
    """A fitted one-hot encoder. Values are compared exactly, and null can be a category."""

    blocks: tuple[IndicatorBlock, ...]
    categories: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], start: int = 0
    ) -> "OneHotEncoder":
        """Index each feature's categories in code point order, nulls last.

        Category 0 gets no indicator. The others are assigned vector positions beginning at ``start``.
        """
        categories_df, cardinalities = checkpoint_with_metrics(
            unpivot_as_strings(df, [], features, "feature", "category").distinct(),
            array(*(count_if(col("feature") == feature) for feature in features)),
        )
        blocks = []
        for block_no, (feature, cardinality) in enumerate(zip(features, cardinalities)):
            blocks.append(
                IndicatorBlock(block_no, feature, start, width=max(cardinality - 1, 0))
            )
            start += blocks[-1].width

        indexed_df = with_key_windows(
            categories_df.withColumn("is_null", col("category").isNull()),
            ["is_null", "category"],
            KeyWindow("feature", before={"category_no": row_count()}),
            size=sum(cardinalities),
        )
        category_no = col("category_no").cast("int")
        offsets = create_map(
            *(lit(x) for block in blocks for x in (block.feature, block.start))
        )
        vocabulary_df = indexed_df.select(
            "feature",
            category_no.alias("category_no"),
            "category",
            when(category_no > 0, offsets[col("feature")] + category_no - 1).alias(
                "vector_position"
            ),
        )
        return cls(tuple(blocks), Lookup.of(vocabulary_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotEncoder":
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").collect()
        vocabulary_df = spark.read.parquet(f"{path}/vocabulary")
        return cls(
            tuple(sorted(IndicatorBlock(*row) for row in blocks)),
            Lookup.of(vocabulary_df),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        create_small_df(spark, self.blocks, _BLOCK_SCHEMA).write.parquet(
            f"{path}/blocks"
        )
        self.vocabulary.write.parquet(f"{path}/vocabulary")

    @property
    def vocabulary(self) -> DataFrame:
        """One row per category: ``feature``, ``category_no``, ``category`` and ``vector_position``."""
        return self.categories.table

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_category_no`` and ``<feature>_position`` for every feature.

        Both are null for an unknown category. The dropped category has index 0 and a null position.
        """
        for block in self.blocks:
            df = self._with_position(df, block.feature)
        return df

    def _with_position(self, df: DataFrame, feature: str) -> DataFrame:
        # Every feature joins the full vocabulary on one string key, so Spark reuses one broadcast.
        lookup = self.categories.reshaped(
            lambda vocabulary_df: vocabulary_df.selectExpr(
                "concat_ws('=', feature, category) AS _category",
                f"category_no AS {feature}_category_no",
                f"vector_position AS {feature}_position",
            )
        )
        join_key = expr(f"concat_ws('=', '{feature}', string({feature}))")
        joined_df = lookup.join_onto(
            df.withColumn("_category", join_key), ["_category"]
        )
        return joined_df.drop("_category")
