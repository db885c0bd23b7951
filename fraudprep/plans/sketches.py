"""Approximate entity statistics from fixed-size sketches, which avoid shuffling the key values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.reshape import unpivot_as_strings
from fraudprep.schemas import ENTITY_KEYS

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
REGISTER_BITS = 14

# A frequent-items sketch tracking t items overcounts by less than this factor * row count / t.
SKETCH_ERROR_FACTOR = 3.5
# Partial sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def estimate_distinct_entities_by_country(purchases: DataFrame) -> DataFrame:
    """Estimate distinct users, devices and IP addresses per country, plus one ``is_total`` row."""
    sketches = (
        hll_sketch_agg(key, REGISTER_BITS).alias(name)
        for name, key in ENTITY_KEYS.items()
    )
    by_country = checkpoint(
        purchases.groupBy("country").agg(count("*").alias("purchases"), *sketches)
    )
    totals = by_country.agg(
        coalesce(F.sum("purchases"), lit(0)).alias("purchases"),
        *(hll_union_agg(name).alias(name) for name in ENTITY_KEYS),
    )
    estimates = (
        coalesce(hll_sketch_estimate(name), lit(0)).alias(f"{name}_estimate")
        for name in ENTITY_KEYS
    )
    return (
        by_country.withColumn("is_total", lit(False))
        .unionByName(totals.withColumn("is_total", lit(True)), allowMissingColumns=True)
        .select("is_total", "country", "purchases", *estimates)
    )


def find_hot_keys(purchases: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every user, device and IP in at least ``min_share`` of rows, with its estimated count.

    The estimation error is below a quarter of ``min_share``, so keys with less than half of that
    share are never returned.
    """
    max_error = min_share / 4
    max_items_tracked = int(SKETCH_ERROR_FACTOR / max_error)
    top_k = int(2 / min_share)
    keys = unpivot_as_strings(
        purchases, [], ENTITY_KEYS.values(), "key_kind", "key_value"
    )
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        keys.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("key_kind", "merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("top"),
        )
        .select("key_kind", "rows", inline("top").alias("key_value", "estimated_count"))
        .filter(col("key_value").isNotNull())
        .filter(col("estimated_count") >= col("rows") * (min_share - max_error))
        .drop("rows")
    )
