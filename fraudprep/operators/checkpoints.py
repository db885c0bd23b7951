"""Truncate lineage by writing to shared storage, so that results survive executor loss."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from fraudprep.operators.reshape import union_all
from fraudprep.session import new_shared_path, get_shared_scratch_dir

# Parquet updates statistics for every value written, and full table scans never use them.
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    get_shared_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *metric_exprs: Column) -> tuple:
    """Return the checkpointed DataFrame followed by each metric, computed in the same pass."""
    # An Observation would be cleaner, but in Spark 4.1 using one makes the session
    # unserializable, which breaks scoring for any MLlib model fitted afterwards.
    aliased_exprs = (expr.alias(f"measure_{i}") for i, expr in enumerate(metric_exprs))
    observed_df = df.observe("checkpoint", *aliased_exprs)
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("checkpoint")
    return checkpointed_df, *json.loads(metrics.json()).values()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    return checkpoint_with_metrics(df, count("*"))


def materialize_to_parquet(
    df: DataFrame, read_schema: StructType | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    This is slower to write than :func:`checkpoint`, but later scans benefit from column pruning.
    It also resets the size estimate to the actual size. A checkpoint keeps the optimizer's
    estimate, which each self-join in a loop squares until query planning stalls.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(read_schema or df.schema).parquet(path)


def materialize_with_task_size(
    df: DataFrame, read_schema: StructType, max_rows_per_task: int
) -> DataFrame:
    """Like :func:`materialize_to_parquet`, but cap read tasks at about ``max_rows_per_task`` rows.

    Spark spreads each scan over all cores, so a union of scans gives smaller tasks with no shuffle.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, "table")
    df.write.options(
        maxRecordsPerFile=max_rows_per_task, **_NO_STATISTICS_OPTIONS
    ).parquet(path)
    parquet_df = spark.read.schema(read_schema).parquet(path)
    files = sorted(parquet_df.inputFiles())
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(files) <= num_cores
        or (
            num_scans := math.ceil(parquet_df.count() / (max_rows_per_task * num_cores))
        )
        <= 1
    ):
        return parquet_df
    paths = [f"{path}/{file.rpartition('/')[2]}" for file in files]
    return union_all(
        spark.read.schema(read_schema).parquet(*paths[i::num_scans])
        for i in range(num_scans)
    )
