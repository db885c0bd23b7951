"""Class balancing with synthetic minority oversampling: SMOTE (Chawla et al., JAIR 16, 2002)."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    get,
    lit,
    sort_array,
    struct,
)

from fraudprep.errors import InputError
from fraudprep.functions.draws import random_fraction, random_index
from fraudprep.functions.vectors import VectorLayout
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.joins import Lookup, fits_broadcast
from fraudprep.operators.key_windows import row_count, with_running_aggregates
from fraudprep.operators.neighbours import NeighbourMode, find_nearest_neighbours
from fraudprep.operators.reshape import union_all
from fraudprep.operators.splits import count_rows_by_label
from fraudprep.settings import SHUFFLE_PARTITIONS

MIN_SAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class Smote:
    """Oversampler that interpolates between a random base row and one of its nearest neighbours.

    Random values depend only on the seed and the synthetic sample ID, so they are independent of
    input order and partitioning. Non-empty input that lacks any of ``labels`` is rejected.
    """

    layout: VectorLayout
    neighbours: int = 5
    mode: NeighbourMode = NeighbourMode.EXACT
    seed: int = 42
    labels: tuple[int, ...] = (0, 1)

    def balance(
        self, df: DataFrame, key: str, label_counts: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Oversample each minority class until all classes have the same row count.

        ``df`` must have ``key``, ``label`` and compact ``features``, and should be cheap to scan.
        Passing ``label_counts`` saves one scan. The result has the schema of
        :func:`to_original_samples`. Synthetic rows have IDs starting at 1 and record their base
        row, neighbour and interpolation step.
        """
        label_counts = label_counts or count_rows_by_label(df, "label")
        if any(label_counts.values()):
            label_counts = {**dict.fromkeys(self.labels, 0), **label_counts}
        sample_dfs = [to_original_samples(df, key, self.layout)]
        next_id = 1
        for label, class_size in sorted(label_counts.items()):
            sample_ids = range(
                next_id, next_id + max(label_counts.values()) - class_size
            )
            if not sample_ids:
                continue
            if class_size <= self.neighbours:
                raise InputError(
                    f"label {label} has {class_size} rows, too few for {self.neighbours} neighbours each"
                )
            minority_df = df.filter(col("label") == label).select(
                key, "label", "features"
            )
            sample_dfs.append(
                self._synthesize(minority_df, key, class_size, sample_ids)
            )
            next_id = sample_ids.stop
        return union_all(sample_dfs)

    def _synthesize(
        self, minority_df: DataFrame, key: str, class_size: int, sample_ids: range
    ) -> DataFrame:
        spark = minority_df.sparkSession
        num_partitions = math.ceil(len(sample_ids) / MIN_SAMPLES_PER_TASK)
        num_partitions = min(num_partitions, SHUFFLE_PARTITIONS.read(spark))
        # A single uniform random index selects both the base row and its neighbour.
        pair_index = random_index(
            "sample_id", self.seed, "line", class_size * self.neighbours
        )
        # Only sample_id and base_no enter the join. The rest is recomputed from sample_id after it.
        sampled_pairs_df = (
            spark.range(sample_ids.start, sample_ids.stop, numPartitions=num_partitions)
            .toDF("sample_id")
            .withColumn("base_no", floor(pair_index / self.neighbours))
            .join(self._lines(minority_df, key, class_size), "base_no")
            .withColumn(
                "far_end", get("far_ends", (pair_index % self.neighbours).cast("int"))
            )
            .select(
                "*",
                "far_end.*",
                random_fraction("sample_id", self.seed, "step").alias("step"),
            )
        )
        return sampled_pairs_df.select(
            lit(True).alias("is_synthetic"),
            "sample_id",
            "label",
            self.layout.stored_between("base", "neighbour", "step").alias("features"),
            col(key).alias(f"base_{key}"),
            f"neighbour_{key}",
            "step",
        )

    def _lines(self, minority_df: DataFrame, key: str, class_size: int) -> DataFrame:
        """Return each row with a zero-based ``base_no`` and its neighbours in ``far_ends``."""
        minority_lookup = Lookup.of(minority_df)
        edges_df = find_nearest_neighbours(
            minority_lookup.table,
            key,
            self.layout,
            self.neighbours,
            self.mode,
            class_size,
        )
        base_df = checkpoint(
            with_running_aggregates(
                minority_lookup.table, [key], class_size, base_no=row_count()
            )
        )
        edges_df = checkpoint(
            edges_df.join(base_df.select(key, "base_no"), key).drop(key, "distance")
        )
        # Many rows can share one neighbour, so the join on the neighbour key must tolerate skew.
        neighbour_lookup = minority_lookup.reshaped(
            lambda df: df.selectExpr(
                f"{key} AS neighbour_{key}", "features AS neighbour"
            )
        )
        neighbour_struct = struct("neighbour_rank", f"neighbour_{key}", "neighbour")
        adjacency_df = (
            neighbour_lookup.join_onto(edges_df, [f"neighbour_{key}"], "inner")
            .groupBy("base_no")
            .agg(sort_array(collect_list(neighbour_struct)).alias("far_ends"))
            .join(base_df.withColumnRenamed("features", "base"), "base_no")
        )
        estimated_bytes = (1 + self.neighbours) * minority_lookup.size_in_bytes
        return (
            broadcast(adjacency_df)
            if fits_broadcast(minority_df.sparkSession, estimated_bytes)
            else adjacency_df
        )


def to_original_samples(df: DataFrame, key: str, layout: VectorLayout) -> DataFrame:
    """Convert original rows to the sample schema, with ``features`` in storage format.

    ``key`` becomes ``sample_id``, and the SMOTE lineage columns are null.
    """
    return df.withColumn("features", layout.stored("features")).selectExpr(
        "false AS is_synthetic",
        f"{key} AS sample_id",
        "label",
        "features",
        f"bigint(NULL) AS base_{key}",
        f"bigint(NULL) AS neighbour_{key}",
        "double(NULL) AS step",
    )
