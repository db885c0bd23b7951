"""Deduplication for tables in which rows with the same key are exact duplicates."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudprep.functions.values import is_in_numbers
from fraudprep.operators.skew import find_hot_key_hashes, key_hash_sql


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows for each key, ordered by ``order_by``.

    Spark applies this limit within each task before the shuffle, so even a hot key shuffles
    at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key.

    Unlike ``distinct``, this lets Spark prune columns that are unused downstream. Streaming
    queries keep every key in state, so duplicates are dropped however late they arrive.
    """
    if df.isStreaming:
        return _deduplicate_within_batches(df, key).dropDuplicates([key])
    return top_n_per_key(df, [key], [key])


def deduplicate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate only keys with too many rows for one task, without shuffling the other rows.

    This prevents skew in a later shuffle on another key, which drops the remaining duplicates.
    """
    hot_key_hashes = find_hot_key_hashes(df, [key])
    if not hot_key_hashes:
        return df
    is_hot_key = is_in_numbers(key_hash_sql([key]), hot_key_hashes)
    return df.filter(~is_hot_key).union(deduplicate_by_key(df.filter(is_hot_key), key))


def _deduplicate_within_batches(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch, since Spark does no map-side deduplication for streams."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(keep_first_per_key, stream_df.schema)
