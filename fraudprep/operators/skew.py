"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from fraudprep.functions.values import quoted
from fraudprep.settings import SHUFFLE_PARTITIONS, SLICE_ROWS

SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 4


class SkewSamplingConfig:
    """Sampling settings under which a key with ``slice_rows`` rows yields about ``per_slice`` samples.

    No table needs more than ``most_slices`` slices, as smaller ones fit in any shuffle partition.
    """

    def __init__(self, spark: SparkSession):
        self.slice_rows = SLICE_ROWS.read(spark)
        self.per_slice = min(SAMPLES_PER_SLICE, self.slice_rows)
        self.fraction = self.per_slice / self.slice_rows
        self.most_slices = SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.read(spark)


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(map(quoted, keys))})"


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hottest keys, using one sampling pass over the key columns."""
    config = SkewSamplingConfig(df.sparkSession)
    hot_keys_df = (
        df.sample(config.fraction, seed=0)
        .groupBy(expr(key_hash_sql(keys)))
        .count()
        .filter(col("count") >= config.per_slice)
        .orderBy(desc("count"))
    )
    return [key_hash for key_hash, _ in hot_keys_df.take(config.most_slices)]
