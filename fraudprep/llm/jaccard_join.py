"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

1. Compute a MinHash signature for each distinct text. Texts that share an LSH band are candidates.
2. Compare each candidate pair's hashes incrementally, and prune the pair as soon as its posterior
   probability of reaching the threshold falls below the tolerance.
3. Verify the remaining pairs on their full shingle sets.

Pairs are never materialized as rows. A text's ``home`` is the minimum node id in any of its LSH
buckets. Near-duplicates usually share a home, so their shingles are shuffled once instead of once
per band or neighbor. Texts with different homes are only grouped together if a pair across those
homes passes step 2. Groups of any size are split into tiles of bounded size, and each tile returns
one row per matched text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fraudprep.errors import InputError
from fraudprep.llm.minhash import (
    HASHES_PER_BAND,
    SIGNATURE_TYPE,
    BayesianFilter,
    jaccard_similarity,
    hash_shingles,
)
from fraudprep.llm.texts import (
    per_slice,
    temp_column_name,
    text_hash,
    sanitized_text,
    with_struct_fields,
)
from fraudprep.operators.checkpoints import materialize_to_parquet
from fraudprep.operators.dedup import top_n_per_key
from fraudprep.operators.graphs import connected_components
from fraudprep.operators.joins import Lookup, join_lookup

# Below this threshold, five-hash bands would require signatures of over a thousand hashes.
MIN_THRESHOLD = 0.6

_TILE_KEYS = ["group", "low_slice", "high_slice"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace and lowercased. A text with fewer than ``shingle_words``
    words is a single shingle, and a null or blank text matches nothing. Shingles are compared by
    their 64-bit hashes. The false negative rate is a few times ``tolerance`` for pairs exactly at
    the threshold, and far lower for more similar pairs. Each slice of a group is limited to roughly
    ``slice_texts`` texts and ``slice_shingles`` shingles; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    slice_texts: int = 512
    slice_shingles: int = 400_000

    def __post_init__(self):
        if not (MIN_THRESHOLD <= self.threshold <= 1 and 0 < self.tolerance < 1):
            raise InputError(
                f"need a threshold from {MIN_THRESHOLD} to 1, and a tolerance < 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

        A class is a connected component of the similarity graph, identified by its minimum id.
        ``n_links`` counts the other rows that a row matches, including exact duplicates and
        repeated rows. A row with a null id is matched normally, but never supplies the class id.
        """
        sketches = self._sketches(docs)
        matched = self._linked(docs, sketches)
        return join_lookup(sketches.select("doc_id", "key"), matched, ["key"]).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per class: the one with the minimum id, with nulls ordered last."""
        key_col = temp_column_name()
        class_id_col = temp_column_name()
        matched = self._linked(docs, self._sketches(docs))
        matched = Lookup.of(
            matched.select("key", "class_id", "leads").toDF(
                key_col, class_id_col, "leads"
            )
        )
        canonical_keys = matched.reshaped(lambda df: df.filter("leads").drop("leads"))
        keyed_docs = docs.withColumn(key_col, text_hash(sanitized_text()))
        is_canonical = col("doc_id").eqNullSafe(col(class_id_col))
        canonical_docs = canonical_keys.join_onto(
            keyed_docs, [key_col], "left_semi", is_canonical
        ).dropDuplicates([key_col])
        return (
            matched.join_onto(keyed_docs, [key_col], "left_anti")
            .union(canonical_docs)
            .drop(key_col)
        )

    def _filter(self) -> BayesianFilter:
        return BayesianFilter.for_threshold(self.threshold, self.tolerance)

    def _sketches(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, text hash ``key``, ``size`` in shingles and ``signature``."""
        pair_filter = self._filter()
        shingle_words = self.shingle_words

        def compute_sketches(texts: pa.Array) -> list:
            shingles = list(hash_shingles(texts, shingle_words))
            return [
                [len(hashes) for hashes in shingles],
                [pair_filter.signature(hashes) for hashes in shingles],
            ]

        text = sanitized_text()
        sketch_col = per_slice(
            compute_sketches, "size int, signature binary", text
        ).alias("sketch")
        sketches = docs.select("doc_id", text_hash(text).alias("key"), sketch_col)
        return materialize_to_parquet(sketches.select("doc_id", "key", "sketch.*"))

    def _linked(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the class and link count per matched ``key``; ``leads`` flags canonical texts."""
        texts = materialize_to_parquet(
            sketches.filter("size > 0")
            .groupBy("key", "size", "signature")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        edges = materialize_to_parquet(
            self._verified(docs, texts, self._meetings(texts))
        )
        # Most classes are one star graph in one tile. Only stars that share a node need merging.
        components = connected_components(
            edges.selectExpr("root AS member", "node AS thing")
        )
        neighbor_counts = (
            edges.groupBy("node")
            .agg(F.sum("partners"), F.min("root"))
            .toDF(*edges.columns)
        )
        node_components = join_lookup(
            neighbor_counts, components.toDF("root", "component"), ["root"]
        )
        members = materialize_to_parquet(
            texts.join(node_components, "node", "left")
            .filter("copies > 1 OR partners > 0")
            .selectExpr(
                "key",
                "first_id",
                "copies",
                "copies - 1 + coalesce(partners, 0) AS n_links",
                "coalesce(component, root, node) AS component",
            )
        )
        classes = members.groupBy("component").agg(
            F.min("first_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            min_by("key", struct(isnull("first_id"), "first_id", "key")).alias(
                "leader"
            ),
        )
        return join_lookup(members, classes, ["component"]).selectExpr(
            "key", "class_id", "class_size", "n_links", "key = leader AS leads"
        )

    def _meetings(self, texts: DataFrame) -> DataFrame:
        """Assign each ``node`` to verification groups, keyed by a pair of (possibly equal) homes."""
        pair_filter = self._filter()
        band_bytes = HASHES_PER_BAND * SIGNATURE_TYPE.itemsize
        bands = texts.withColumn("band", explode(lit(list(range(pair_filter.bands)))))
        bucket_expr = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
        entries = bands.selectExpr("node", "size", f"{bucket_expr} AS group")
        buckets = entries.groupBy("group").agg(
            count("*").alias("n"), F.min("node").alias("lead")
        )
        candidates = materialize_to_parquet(
            join_lookup(
                entries, buckets.filter("n > 1"), ["group"], "inner"
            ).withColumn("home", F.min("lead").over(Window.partitionBy("node")))
        )

        def find_cross_home_candidates(tile: pa.Table) -> pa.Table:
            homes = tile["home"].to_numpy()
            pair_mask = _get_tile_pair_mask(tile) & (homes[:, None] != homes)
            left, right = pair_filter.survivors(
                tile["signature"].to_pylist(), pair_mask
            )
            row_indices, target_homes = np.unique(
                [np.r_[left, right], homes[np.r_[right, left]]], axis=1
            )
            return (
                tile.select(["node", "size", "home"])
                .take(row_indices)
                .append_column("host", [target_homes])
            )

        bucket_flags = candidates.groupBy("group").agg(
            (F.min("home") < F.max("home")).alias("is_mixed")
        )
        mixed_entries = join_lookup(
            candidates, bucket_flags.filter("is_mixed"), ["group"], "left_semi"
        )
        cross_home = _apply_in_tiles(
            mixed_entries.join(texts.select("node", "signature"), "node"),
            ceil(col("n") / self.slice_texts),
            find_cross_home_candidates,
            "node long, size int, home long, host long",
        )
        same_home = candidates.selectExpr("node", "size", "home", "home AS host")
        group_key = struct(
            least("home", "host").alias("a"), greatest("home", "host").alias("b")
        )
        assignments = (
            cross_home.union(same_home).distinct().withColumn("group", group_key)
        )
        return materialize_to_parquet(assignments)

    def _verified(
        self, docs: DataFrame, texts: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        """Verify candidate pairs by their exact Jaccard similarity.

        Returns one row per tile and matched ``node``, with the number of input rows it matches
        (``partners``) and the ``root`` of its component within the tile.
        """
        pair_filter = self._filter()
        shingle_words = self.shingle_words
        threshold = self.threshold

        def compute_shingle_sets(texts: pa.Array) -> list:
            return [
                [
                    np.unique(hashes).tobytes()
                    for hashes in hash_shingles(texts, shingle_words)
                ]
            ]

        def verify_tile(tile: pa.Table) -> pa.Table:
            target_homes = tile["host"].to_numpy()
            homes = tile["home"].to_numpy()
            pair_mask = _get_tile_pair_mask(tile) & (target_homes[:, None] == homes)
            left, right = pair_filter.survivors(
                tile["signature"].to_pylist(), pair_mask
            )
            if len(left):
                shingle_sets = [
                    np.frombuffer(buffer, np.uint64)
                    for buffer in tile["shingles"].to_pylist()
                ]
                is_match = jaccard_similarity(shingle_sets, left, right) >= threshold
                left, right = left[is_match], right[is_match]
            return _summarize_tile_edges(tile, left, right)

        candidates = texts.join(assignments, "node", "left_semi").drop(
            "size", "first_id"
        )
        keyed_docs = docs.select(text_hash(sanitized_text()).alias("key"), "text")
        candidate_docs = top_n_per_key(
            join_lookup(keyed_docs, candidates, ["key"], "inner"), ["node"], ["node"]
        )
        shingled_docs = with_struct_fields(
            candidate_docs,
            per_slice(compute_shingle_sets, "shingles binary", sanitized_text()),
        )
        load_factor = greatest(
            count("*") / self.slice_texts, F.sum("size") / self.slice_shingles
        )
        slice_counts = assignments.groupBy("group").agg(
            least(ceil(load_factor), count("*")).alias("slices")
        )
        with_slice_counts = join_lookup(
            assignments, slice_counts.filter("slices > 1"), ["group"]
        )
        return _apply_in_tiles(
            with_slice_counts.join(shingled_docs.drop("key", "text"), "node"),
            coalesce("slices", lit(1)),
            verify_tile,
            "node long, partners long, root long",
        )


def _apply_in_tiles(
    df: DataFrame,
    num_slices: Column,
    tile_func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition each ``group`` and apply ``tile_func`` to every slice and pair of slices."""
    sliced = df.withColumn("slice", pmod(xxhash64("node"), num_slices))
    replicated = sliced.withColumn("other", explode(sequence(lit(0), num_slices - 1)))
    tiled = replicated.withColumns(
        {"low_slice": least("slice", "other"), "high_slice": greatest("slice", "other")}
    )
    return tiled.groupBy(_TILE_KEYS).applyInArrow(tile_func, schema)


def _get_tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs that this tile compares, each in one direction only."""
    is_single_slice = tile["low_slice"][0] == tile["high_slice"][0]
    sort_key = tile["node" if is_single_slice else "slice"].to_numpy()
    return sort_key[:, None] < sort_key


def _summarize_tile_edges(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce the tile's edges to match counts and a star forest with the same components."""
    nodes = tile["node"].to_numpy()
    roots = np.arange(len(tile))
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    neighbor_counts = np.bincount(
        src, tile["copies"].to_numpy()[dst], len(tile)
    ).astype(np.int64)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    summary = pa.table(
        {"node": nodes, "partners": neighbor_counts, "root": nodes[roots]}
    )
    return summary.filter(neighbor_counts > 0)
