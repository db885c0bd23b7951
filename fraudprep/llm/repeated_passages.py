"""Exact substring deduplication: remove passages of a minimum byte length that repeat in a corpus.

A :class:`SuffixIndex` identifies suffixes that share a prefix. Only the excerpts around these
candidates are shuffled and compared, which extends each match to the exact set of equal windows.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from fraudprep.llm.excerpts import (
    EXCERPT_SCHEMA,
    SPAN_SCHEMA,
    find_repeats_in_sorted_excerpts,
    windows_to_spans,
    extract_excerpts,
)
from fraudprep.llm.suffix_index import SuffixIndex, text_bytes, text_ref
from fraudprep.llm.texts import (
    get_lengths,
    slices,
    temp_column_name,
    text_hash,
    with_struct_fields,
)
from fraudprep.operators.checkpoints import materialize_to_parquet
from fraudprep.operators.joins import Lookup, join_lookup
from fraudprep.session import new_shared_path

MAX_EXCERPTS_PER_CORE = 20_000


def build_index_in_batches(
    docs: DataFrame, batches: int = 4, **index_options: int
) -> SuffixIndex:
    """Build an index in the scratch directory, hash-partitioning rows into batches by id."""
    spark = docs.sparkSession
    index = SuffixIndex(spark, new_shared_path(spark, "suffix-index"), **index_options)
    for batch_id in range(batches):
        index.add(docs.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id))
    return index


def remove_repeated_passages(
    docs: DataFrame,
    index: SuffixIndex,
    first_batch: int = 0,
    crowd: int = MAX_EXCERPTS_PER_CORE,
) -> DataFrame:
    """Add ``removed`` (maximal byte spans covered by duplicate windows) and ``kept`` (the rest).

    ``docs`` must contain the rows of all batches. A window is a duplicate if it also occurs at any
    other position, including an overlapping one. Windows never cross document boundaries. Every
    occurrence is removed, so duplicate rows become empty unless they are shorter than a window.
    Null text is treated as empty. ``kept`` is binary because a span may end mid-character.

    With ``first_batch``, the result is complete for rows in that batch and later ones; earlier
    rows are compared only where they match those rows. ``crowd`` is the skew threshold: the
    maximum number of excerpts sharing a ``core`` key that a single task compares. It does not
    affect the result.
    """
    key_col = temp_column_name()
    removed_col = temp_column_name()
    spans = _find_repeated_spans(docs, index, first_batch, crowd).groupBy(
        col("key").alias(key_col)
    )
    spans = spans.agg(collect_set(struct("start", "end")).alias("spans"))
    # Merge intervals: with starts and ends sorted independently, there is a gap wherever a start
    # exceeds the previous end.
    bounds = spans.selectExpr(
        key_col, "sort_array(spans.start) starts", "sort_array(spans.end) ends"
    )
    merged_spans = bounds.selectExpr(
        key_col,
        "filter(starts, (start, n) -> n = 0 OR start > ends[n - 1]) AS start",
        "filter(ends, (end, n) -> n = size(ends) - 1 OR end < starts[n + 1]) AS end",
    ).select(key_col, arrays_zip("start", "end").alias(removed_col))
    docs_with_spans = join_lookup(
        docs.withColumn(key_col, text_hash(text_bytes())), merged_spans, [key_col]
    )
    removed_spans = coalesce(removed_col, array())
    result = struct(
        removed_spans.alias("removed"),
        _remove_spans(text_bytes(), removed_spans).alias("kept"),
    )
    return with_struct_fields(docs_with_spans, result).drop(key_col, removed_col)


def _find_repeated_spans(
    docs: DataFrame, index: SuffixIndex, first_batch: int, crowd: int
) -> DataFrame:
    """Return the duplicate spans for each text ``key``. Spans may overlap."""
    anchors = index.anchors

    def to_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(get_lengths(batch["text"])):
                yield extract_excerpts(batch[row_slice], anchors)

    matches = index.matches(first_batch).groupBy("text_ref")
    matches = matches.agg(collect_set("position").alias("positions"))
    texts = docs.select(text_ref().alias("text_ref"), text_bytes().alias("text"))
    texts = join_lookup(texts, matches, ["text_ref"], "inner")
    texts = texts.select(text_hash(col("text")).alias("key"), "text", "positions")
    excerpts = materialize_to_parquet(texts.mapInArrow(to_excerpts, EXCERPT_SCHEMA))

    hot_cores = Lookup.of(excerpts.groupBy("core").count().filter(col("count") > crowd))
    unskewed_excerpts = hot_cores.join_onto(excerpts, ["core"], "left_anti")
    sorted_excerpts = unskewed_excerpts.repartition("core").sortWithinPartitions("core")
    spans = sorted_excerpts.mapInArrow(
        lambda batches: find_repeats_in_sorted_excerpts(batches, anchors), SPAN_SCHEMA
    )
    if hot_cores.is_empty:
        return spans
    return spans.union(
        _find_hot_core_spans(
            hot_cores.join_onto(excerpts, ["core"], "left_semi"), index
        )
    )


def _find_hot_core_spans(excerpts: DataFrame, index: SuffixIndex) -> DataFrame:
    """Find duplicate spans for ``core`` keys too skewed for one task by counting window hashes."""
    length = index.length

    def to_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["offsets"]).to_numpy()
            offsets = batch["offsets"].flatten().to_numpy()
            yield windows_to_spans(batch, row_indices, offsets, offsets + length)

    excerpt_counts = excerpts.groupBy("excerpt").agg(
        F.sum(size("starts")).alias("copies")
    )
    offset = explode(sequence(lit(0), F.length("excerpt") - length))
    windows = excerpt_counts.withColumns(
        {"shape": md5("excerpt"), "offset": offset}
    ).selectExpr(
        "shape",
        "offset",
        "copies",
        f"md5(substring(excerpt, offset + 1, {length})) AS window",
    )
    duplicate_windows = (
        windows.groupBy("window")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    duplicate_offsets = join_lookup(
        windows, duplicate_windows, ["window"], "left_semi"
    ).groupBy("shape")
    duplicate_offsets = duplicate_offsets.agg(collect_list("offset").alias("offsets"))
    hashed_excerpts = excerpts.select("key", "starts", md5("excerpt").alias("shape"))
    return join_lookup(
        hashed_excerpts, duplicate_offsets, ["shape"], "inner"
    ).mapInArrow(to_spans, SPAN_SCHEMA)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``, which must be disjoint and sorted ascending."""
    gap_starts = concat(array(lit(0)), spans["end"])
    gap_ends = concat(spans["start"], array(F.length(data)))

    def concat_gaps(content: Column) -> Column:
        parts = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: content.substr(start + 1, end - start),
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    # Bind the bytes to a lambda variable so they are evaluated once rather than once per span.
    return transform(array(data), concat_gaps)[0]
