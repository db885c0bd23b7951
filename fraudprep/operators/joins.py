"""Skew-aware joins against lookup tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from fraudprep.functions.values import is_in_numbers, quoted
from fraudprep.operators.checkpoints import checkpoint_with_metrics
from fraudprep.operators.reshape import unique_column_name
from fraudprep.operators.skew import find_hot_key_hashes, key_hash_sql
from fraudprep.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS

MAX_SALTS = 1024


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table whose measured size determines the join strategy.

    A small table is broadcast. A large one uses a salted shuffle join: rows with hot keys are
    spread over many tasks, and the lookup rows for those keys are replicated to each of them.
    """

    table: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        checkpointed_df, size_in_bytes = checkpoint_with_metrics(
            df, estimate_table_bytes(df)
        )
        return cls(checkpointed_df, size_in_bytes)

    @property
    def is_empty(self) -> bool:
        return self.size_in_bytes == 0

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.table.sparkSession, self.size_in_bytes)

    def reshaped(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a transformed lookup with the same size estimate. ``transform`` must not enlarge it."""
        return Lookup(transform(self.table), self.size_in_bytes)

    def join_onto(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join the lookup onto ``df`` using the join keys ``on`` and an optional extra ``condition``.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A large lookup table costs
        one extra pass over ``df`` to detect hot keys.
        """
        lookup_df = self.table
        keys = list(on)
        salt_col = unique_column_name(df, "_salt")
        if not (self.is_small or df.isStreaming) and (
            hot_hashes := find_hot_key_hashes(df, keys)
        ):
            df, lookup_df = _salt_hot_keys(df, lookup_df, keys, hot_hashes, salt_col)
            keys.append(salt_col)
        aliases = {key: unique_column_name(df, f"_lookup_{key}") for key in keys}
        lookup_df = lookup_df.withColumnsRenamed(aliases)
        keys_match = expr(
            " AND ".join(f"{quoted(a)} = {quoted(b)}" for a, b in aliases.items())
        )
        return df.join(
            broadcast(lookup_df) if self.is_small else lookup_df,
            keys_match if condition is None else keys_match & condition,
            how,
        ).drop(salt_col, *aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a one-off join of ``lookup_df`` onto ``df``; see :class:`Lookup`."""
    return Lookup.of(lookup_df).join_onto(df, on, how)


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    field_sizes = (
        _estimate_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum(8L + {' + '.join(field_sizes)}), 0)")


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES.read(spark)


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of the join: one of many salts for hot keys, otherwise 0."""
    num_salts = min(SHUFFLE_PARTITIONS.read(df.sparkSession), MAX_SALTS)
    is_hot = is_in_numbers(key_hash_sql(keys), hot_hashes)
    # Equal values hash equally only if they have the same type.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    # Salt by input partition so that even exact duplicates are spread across tasks.
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return df.withColumn(salt_col, row_salt), lookup_df.withColumn(
        salt_col, explode(all_salts)
    )


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL that estimates the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_bytes_sql(f"{value_sql}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8 * coalesce(array_size({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        item_size = _estimate_bytes_sql("item", data_type.elementType)
        return f"16 + coalesce(aggregate({value_sql}, 0L, (so_far, item) -> so_far + {item_size}), 0)"
    return "8"
