"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison.

1. A k-d tree built from a bounded sample partitions the space into cells of similar size.
2. Each vector searches its home cell, which gives an upper bound on its search radius.
3. It then probes only the cells whose bounding box lies within that radius.
4. Its matches from all cells are merged.

Bounding boxes prune poorly in high dimensions. High-dimensional vectors therefore use large cells,
which turns step 3 into a join of a few large blocks and leaves finer pruning to the tasks.

Sampling affects performance only. Cells with many candidates or queries are split into tiles of
bounded size, and duplicate vectors are limited to the few candidates that can appear in a result.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from fraudprep.functions.draws import random_bits, random_fraction
from fraudprep.functions.values import is_in_numbers
from fraudprep.functions.vectors import VectorLayout
from fraudprep.operators import cells
from fraudprep.operators.cells import CellTree, to_matrix, find_nearest_in_tile
from fraudprep.operators.checkpoints import checkpoint, checkpoint_with_count
from fraudprep.operators.dedup import top_n_per_key
from fraudprep.settings import CELL_ROWS, SHUFFLE_PARTITIONS
from fraudprep.sources.tables import create_small_df

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(cells)

SAMPLES_PER_CELL = 128
# Maximum number of scalar values in a sample. Also bounds the tree and the per-cell tables.
MAX_SAMPLED_VALUES = 8_000_000
CELLS_PER_TILE = 2
# Cell size doubles for every four numeric dimensions beyond this width, up to MAX_CELL_GROWTH.
NARROW_VECTOR_WIDTH = 10
MAX_CELL_GROWTH = 16

TARGET_RECALL = 0.96
RECALL_SAMPLE_SIZE = 2000
# Approximate search caps the cell size at this factor times the square root of the row count.
CELL_ROWS_SQRT_FACTOR = 8

_TILE_KEYS = ["cell", "query_tile", "candidate_tile"]
_QUERY_SCHEMA = "id bigint, vector array<double>, cell int, radius double, reach double"
_CELL_PROBE_SCHEMA = (
    "id long, vector array<double>, radius double, home int, reach double, cell int"
)
_MATCHES_SCHEMA = "matches array<struct<rounded: double, id: bigint, distance: double>>"


class NeighbourMode(StrEnum):
    """Search mode. ``APPROXIMATE`` skips cells in the outer part of each vector's search radius.

    The cutoff is calibrated on the data: a few thousand vectors are searched exactly, and the search
    then uses the smallest fraction of the radius that achieves ``TARGET_RECALL`` on that sample.
    """

    EXACT = "exact"
    APPROXIMATE = "approximate"


def find_nearest_neighbours(
    df: DataFrame,
    key: str,
    layout: VectorLayout,
    k: int = 5,
    mode: NeighbourMode = NeighbourMode.EXACT,
    size: int | None = None,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each row by Euclidean distance.

    The output has ``<key>``, a 1-based ``neighbour_rank``, ``neighbour_<key>`` and ``distance``.

    ``key`` must be a unique ``bigint`` and ``features`` a compact vector. A row is never its own
    neighbour, but another row with the same vector can be. Neighbours are ranked by distance (to
    nine decimals in exact mode) and then by key. If ``df`` is cheap to read, pass its row count as
    ``size`` to skip the initial checkpoint.
    """
    points = df.selectExpr(f"{key} AS id", "features AS vector")
    if size is None:
        points, size = checkpoint_with_count(points)
    is_exact = NeighbourMode(mode) is NeighbourMode.EXACT
    cell_rows = _choose_cell_size(df.sparkSession, size, layout, is_exact)
    # Skip the tree if the input fits in one cell, or is so small that all rows are neighbours.
    if size <= (cell_rows if is_exact else k + 1):
        tile_df = points.withColumns(dict.fromkeys(_TILE_KEYS, lit(0)))
        matches_df = _search_tiles(
            _with_unbounded_radius(tile_df),
            _limit_duplicate_vectors(tile_df, k),
            layout,
            k,
        )
    else:
        matches_df = _Search.over(points, size, layout, k, cell_rows).matches(
            not is_exact
        )
    return _select_top_matches(
        matches_df, k, "rounded" if is_exact else "distance"
    ).selectExpr(
        f"id AS {key}",
        "neighbour_rank",
        f"match.id AS neighbour_{key}",
        "match.distance",
    )


@dataclass(frozen=True)
class _Search:
    """A search over points assigned to cells. A tile pairs subsets of a cell's queries and candidates."""

    placed: DataFrame
    size: int
    candidates: DataFrame
    candidates_per_cell: Mapping[int, int]
    tree: CellTree
    layout: VectorLayout
    count: int
    cell_rows: int

    @classmethod
    def over(
        cls, points: DataFrame, size: int, layout: VectorLayout, k: int, cell_rows: int
    ) -> "_Search":
        tree = _build_cell_tree(points, size, layout, k, cell_rows)
        width = layout.compact_length

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell_ids = tree.cell_of(to_matrix(batch["vector"], width))
                yield batch.append_column("cell", pa.array(cell_ids))

        assigned_df = checkpoint(
            points.mapInArrow(assign_cells, "id bigint, vector array<double>, cell int")
        )
        candidates_df = checkpoint(_limit_duplicate_vectors(assigned_df, k))
        bounds_df = (
            candidates_df.select("cell", posexplode("vector").alias("axis", "value"))
            .groupBy("cell", "axis")
            .agg(F.min("value"), F.max("value"), F.count("*"))
        )
        cell_ids, axes, mins, maxs, counts = (
            column.to_numpy() for column in bounds_df.toArrow().columns
        )
        tree.set_boxes((cell_ids, axes), mins, maxs)
        candidates_per_cell = dict(zip(cell_ids.tolist(), counts.tolist()))
        return cls(
            assigned_df,
            size,
            candidates_df,
            candidates_per_cell,
            tree,
            layout,
            k,
            cell_rows,
        )

    def matches(self, is_approximate: bool) -> DataFrame:
        """Return each point's ``matches`` from its home tile and every other tile that it probes."""
        queries_df, candidates_df = self._in_tiles(self.placed, _with_unbounded_radius)
        queries_df = queries_df.withColumn("candidate_tile", _assign_tile("candidate"))
        home_matches_df = checkpoint(
            _search_tiles(queries_df, candidates_df, self.layout, self.count)
        )
        radius_fraction = (
            self._sufficient_reach(home_matches_df) if is_approximate else 1.0
        )
        return home_matches_df.union(
            self._search_away(home_matches_df, radius_fraction)
        )

    def _sufficient_reach(self, home_matches_df: DataFrame) -> float:
        sample_df = home_matches_df.filter(
            random_fraction("id", 0, "probe") < RECALL_SAMPLE_SIZE / self.size
        )
        exact_df = _select_top_matches(
            sample_df.union(self._search_away(sample_df, 1.0)), self.count, "rounded"
        )
        return exact_df.agg(percentile("reach", TARGET_RECALL)).first()[0]

    def _search_away(
        self, home_matches_df: DataFrame, radius_fraction: float
    ) -> DataFrame:
        """Search the remaining tiles of the cells within ``radius_fraction`` of each search radius."""
        tree = self.tree
        width = self.layout.compact_length

        def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["vector"], width)
                radii = batch["radius"].to_numpy()
                # A point with too few neighbours so far keeps an infinite radius and probes all cells.
                max_distances = np.multiply(
                    radii, radius_fraction, out=radii.copy(), where=np.isfinite(radii)
                )
                for cell, indices, box_distances in tree.cells_within(
                    points, max_distances
                ):
                    probes = batch.take(indices).append_column(
                        "reach", pa.array(box_distances / radii[indices])
                    )
                    yield probes.append_column(
                        "cell", pa.repeat(np.int32(cell), len(indices))
                    )

        multi_tile_cells = [
            cell
            for cell, count in self.candidates_per_cell.items()
            if self._tiles(count) > 1
        ]
        is_other_cell = col("cell") != col("home")

        def build_probes(points: DataFrame) -> DataFrame:
            source_df = points.selectExpr("id", "vector", "radius", "cell AS home")
            probes_df = source_df.mapInArrow(probe_cells, _CELL_PROBE_SCHEMA)
            return probes_df.filter(
                is_other_cell | is_in_numbers("cell", multi_tile_cells)
            )

        queries_df, candidates_df = self._in_tiles(home_matches_df, build_probes)
        queries_df = queries_df.withColumn(
            "candidate_tile", _explode_tiles("candidate")
        )
        is_unsearched = is_other_cell | (
            col("candidate_tile") != _assign_tile("candidate")
        )
        return _search_tiles(
            queries_df.filter(is_unsearched), candidates_df, self.layout, self.count
        )

    def _in_tiles(
        self, points: DataFrame, build_queries: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries with their ``query_tile``, and the candidates replicated per query tile.

        Query tile counts are estimated from a sample, so the full query set is computed only once.
        """
        fraction = min(1.0, SAMPLES_PER_CELL / self.cell_rows)
        sample_df = build_queries(
            points.filter(random_fraction("id", 0, "tiles") < fraction)
        )
        queries_df = build_queries(points)
        sample_counts = dict(sample_df.groupBy("cell").count().collect())
        tile_counts = (
            (
                cell,
                self._tiles(sample_counts.get(cell, 1) / fraction),
                self._tiles(num_candidates),
            )
            for cell, num_candidates in self.candidates_per_cell.items()
        )
        schema = "cell int, query_tiles int, candidate_tiles int"
        tiles_df = broadcast(
            create_small_df(queries_df.sparkSession, tile_counts, schema)
        )
        candidates_df = self.candidates.join(tiles_df, "cell").withColumns(
            {
                "query_tile": _explode_tiles("query"),
                "candidate_tile": _assign_tile("candidate"),
            }
        )
        return (
            queries_df.join(tiles_df, "cell").withColumn(
                "query_tile", _assign_tile("query")
            ),
            candidates_df,
        )

    def _tiles(self, num_rows: float) -> int:
        return math.ceil(num_rows / (CELLS_PER_TILE * self.cell_rows))


def _choose_cell_size(
    spark: SparkSession, size: int, layout: VectorLayout, is_exact: bool
) -> int:
    base_rows = CELL_ROWS.read(spark)
    if not is_exact:
        return min(base_rows, CELL_ROWS_SQRT_FACTOR * math.isqrt(size))
    growth = min(
        1 << max(layout.numeric - NARROW_VECTOR_WIDTH, 0) // 4, MAX_CELL_GROWTH
    )
    # Larger cells would reduce parallelism by leaving fewer cell pairs than tasks.
    max_cell_rows = size // math.isqrt(SHUFFLE_PARTITIONS.read(spark))
    return max(base_rows, min(growth * base_rows, max_cell_rows, size // 2))


def _build_cell_tree(
    points: DataFrame, size: int, layout: VectorLayout, k: int, cell_rows: int
) -> CellTree:
    width = layout.compact_length
    fraction = min(
        1.0, SAMPLES_PER_CELL / cell_rows, MAX_SAMPLED_VALUES / (size * width)
    )
    sample = points.filter(random_fraction("id", 0, "cells") < fraction).toArrow()[
        "vector"
    ]
    distinct_vectors = np.unique(to_matrix(sample, width), axis=0)
    return CellTree(
        distinct_vectors, layout.numeric, cell_rows * fraction, fewest=k + 1
    )


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector. Ties break by id, so the rest are never neighbours."""
    return top_n_per_key(points, [xxhash64("vector"), "vector"], ["id"], k + 1)


def _with_unbounded_radius(points: DataFrame) -> DataFrame:
    return points.withColumns({"radius": lit(math.inf), "reach": lit(0.0)})


def _search_tiles(
    queries_df: DataFrame, candidates_df: DataFrame, layout: VectorLayout, k: int
) -> DataFrame:
    """Return the queries with their ``matches`` in each tile and ``radius`` tightened to those."""
    num_numeric = layout.numeric
    width = layout.compact_length

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        matches, radii = find_nearest_in_tile(
            queries, candidates, k, num_numeric, width
        )
        passthrough = {name: queries[name] for name in ("id", "cell", "reach")}
        vectors = queries["vector"].cast(pa.list_(pa.float64()))
        return pa.table(
            passthrough | {"vector": vectors, "radius": radii, "matches": matches}
        )

    # Both sides derive from the same DataFrame, so re-alias one to avoid ambiguous columns.
    columns = [*_TILE_KEYS, "id", "vector"]
    return (
        queries_df.select(*columns, "radius", "reach")
        .groupBy(*_TILE_KEYS)
        .cogroup(candidates_df.select(columns).toDF(*columns).groupBy(*_TILE_KEYS))
        .applyInArrow(search_tile, f"{_QUERY_SCHEMA}, {_MATCHES_SCHEMA}")
    )


def _select_top_matches(matches_df: DataFrame, k: int, sort_field: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy(f"match.{sort_field}", "match.id")
    )
    exploded_df = matches_df.select("id", "reach", explode("matches").alias("match"))
    return exploded_df.withColumn("neighbour_rank", rank).filter(
        col("neighbour_rank") <= k
    )


def _assign_tile(side: str) -> Column:
    return pmod(random_bits("id", 0, side), col(f"{side}_tiles")).cast("int")


def _explode_tiles(side: str) -> Column:
    return expr(f"explode(sequence(0, {side}_tiles - 1))")
