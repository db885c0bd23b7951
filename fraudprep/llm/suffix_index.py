"""An incremental, LSM-style suffix array index that finds long matches as batches are added.

Each batch gets a sparse suffix array: the suffixes chosen by :class:`AnchorSelector`, sorted by
prefix. The array is merge-joined against every existing level and then becomes a level itself.
Two levels with the same number of batches are compacted into one before the next join (Bentley
and Saxe, 1980), so n batches produce about log2(n) levels and each suffix is rewritten about
log2(n) times.

All arrays use the same bucketing, so each batch is shuffled once and levels are never reshuffled.
"""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import astuple, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, inline, lit, struct, xxhash64

from fraudprep.errors import InputError
from fraudprep.llm.anchors import HASHED_BYTES, LONGEST_PASSAGE, AnchorSelector
from fraudprep.llm.texts import get_lengths, slices
from fraudprep.operators.reshape import union_all
from fraudprep.settings import SHUFFLE_PARTITIONS
from fraudprep.sources.folders import list_names, qualify_path
from fraudprep.sources.tables import create_small_df
from fraudprep.sources.versions import VersionedFolder

# Among suffixes in a slice that share a prefix, only the first has salt 0. The rest are already
# known to match, and salting them spreads a very common passage across all buckets to avoid skew.
_SORT_COLUMNS = ["head", "salt"]
_SUFFIX_SCHEMA = "head binary, salt int, text_ref long, position int, is_tied boolean"
_MATCH_SCHEMA = "text_ref long, position int, head_hash long"
_STATE_SCHEMA = "length int, depth int, buckets int, paths array<string>, sizes array<int>, logs array<string>"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def text_ref() -> Column:
    """Return the hash that identifies a text in the index. A collision only costs a comparison."""
    return xxhash64(text_bytes())


@dataclass(frozen=True)
class _IndexState:
    """Index metadata: level paths and sizes in batches (oldest first), and per-batch match logs."""

    length: int
    depth: int
    buckets: int
    paths: list[str]
    sizes: list[int]
    logs: list[str]


@dataclass(frozen=True)
class SuffixIndex(VersionedFolder):
    """A suffix index stored under ``root`` for finding repeated passages of ``length`` bytes.

    Suffixes are sorted by their first ``depth`` bytes; a larger depth increases the index size but
    reduces false positives. ``buckets`` is fixed when the first batch is added and defaults to the
    number of shuffle partitions.
    """

    length: int = 200
    depth: int = 32
    buckets: int | None = None

    def __post_init__(self):
        if not HASHED_BYTES <= self.depth <= self.length <= LONGEST_PASSAGE:
            raise InputError(
                f"need {HASHED_BYTES} <= depth <= length <= {LONGEST_PASSAGE}"
            )

    @property
    def anchors(self) -> AnchorSelector:
        return AnchorSelector(self.length, self.depth)

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches. The commit is atomic, even if the job is interrupted."""
        state = self._state()
        with self.new_version(len(state.logs)) as version_dir, ExitStack() as cleanup:
            store = _SuffixArrayStore(self.spark, state.buckets, cleanup)
            paths = list(state.paths)
            sizes = list(state.sizes)
            while sizes[1:] and sizes[-2] == sizes[-1]:
                sizes[-2:] = [2 * sizes[-1]]
                merged_df = _merged(*map(store.read, paths[-2:]))
                paths[-2:] = [
                    store.write(merged_df, f"{version_dir}/level-{sizes[-1]}")
                ]

            batch_path = store.write(
                self._sorted_suffixes(docs, state.buckets), f"{version_dir}/level-1"
            )
            batch_df = store.read(batch_path)
            log_path = f"{version_dir}/matches"
            match_dfs = [
                batch_df.filter("is_tied"),
                *(_find_level_matches(batch_df, store.read(path)) for path in paths),
            ]
            columns = "text_ref", "position", xxhash64("head").alias("head_hash")
            union_all(df.select(*columns) for df in match_dfs).write.parquet(log_path)

            state = replace(
                state,
                paths=[*paths, batch_path],
                sizes=[*sizes, 1],
                logs=[*state.logs, log_path],
            )
            create_small_df(self.spark, [astuple(state)], _STATE_SCHEMA).write.parquet(
                f"{version_dir}/state"
            )

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        return self._state().sizes

    def matches(self, first_batch: int = 0) -> DataFrame:
        """Return ``text_ref`` and ``position`` for each suffix that shares its prefix with another.

        The result may contain duplicates. With ``first_batch`` (zero-based), only matches involving
        that batch or a later one are returned.
        """
        log_paths = self._state().logs
        if not log_paths[first_batch:]:
            return create_small_df(self.spark, [], _MATCH_SCHEMA)
        recent_df = self.spark.read.schema(_MATCH_SCHEMA).parquet(
            *log_paths[first_batch:]
        )
        if not log_paths[:first_batch]:
            return recent_df
        earlier_df = self.spark.read.schema(_MATCH_SCHEMA).parquet(
            *log_paths[:first_batch]
        )
        return recent_df.unionByName(
            earlier_df.join(recent_df.select("head_hash").distinct(), "head_hash")
        )

    def superseded(self) -> list[str]:
        """Return the paths of levels replaced by compaction, for cleanup by a retention job."""
        level_paths = (
            f"{version.path}/{name}"
            for version in self.versions()
            for name in list_names(self.spark, version.path)
            if version.is_done and name.startswith("level-")
        )
        return sorted(set(level_paths) - set(self._state().paths))

    def _state(self) -> _IndexState:
        if not self.live():
            buckets = self.buckets or SHUFFLE_PARTITIONS.read(self.spark)
            return _IndexState(self.length, self.depth, buckets, [], [], [])
        state = _IndexState(
            *self.spark.read.schema(_STATE_SCHEMA)
            .parquet(f"{self.current()}/state")
            .first()
        )
        if (state.length, state.depth) != (self.length, self.depth):
            raise InputError(
                f"{self.root} has length {state.length} and depth {state.depth}"
            )
        return state

    def _sorted_suffixes(self, docs: DataFrame, buckets: int) -> DataFrame:
        """Build the batch's suffix array. ``leads`` flags one representative suffix per prefix."""
        anchors = self.anchors

        def sample_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slices(get_lengths(batch["text"])):
                    yield _extract_suffixes(batch[row_slice], anchors)

        texts = docs.select(text_ref().alias("text_ref"), text_bytes().alias("text"))
        suffixes = texts.mapInArrow(sample_suffixes, _SUFFIX_SCHEMA).repartition(
            buckets, *_SORT_COLUMNS
        )
        window_spec = "OVER (PARTITION BY head, salt ORDER BY text_ref, position)"
        return suffixes.selectExpr(
            "* EXCEPT (is_tied)",
            f"is_tied OR lag(true, 1, false) {window_spec} OR lead(true, 1, false) {window_spec} AS is_tied",
            f"salt = 0 AND lag(false, 1, true) {window_spec} AS leads",
        )


@dataclass(frozen=True)
class _SuffixArrayStore:
    """Bucketed, sorted Parquet tables that stay in the catalog only until ``cleanup`` exits."""

    spark: SparkSession
    buckets: int
    cleanup: ExitStack

    def write(self, suffixes: DataFrame, path: str) -> str:
        suffixes.write.insertInto(self._table(path))
        return path

    def read(self, path: str) -> DataFrame:
        return self.spark.table(self._table(path))

    def _table(self, path: str) -> str:
        table_name = f"suffix_array_{uuid.uuid4().hex}"
        sort_columns = ", ".join(_SORT_COLUMNS)
        location = (
            qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_SUFFIX_SCHEMA}, leads boolean) USING parquet"
            f" OPTIONS (compression 'zstd') LOCATION '{location}'"
            f" CLUSTERED BY ({sort_columns}) SORTED BY ({sort_columns}) INTO {self.buckets} BUCKETS"
        )
        self.cleanup.callback(self.spark.sql, f"DROP TABLE {table_name}")
        return table_name


def _extract_suffixes(texts: pa.RecordBatch, anchors: AnchorSelector) -> pa.RecordBatch:
    """Return one suffix per text and distinct prefix (``head``).

    ``is_tied`` is true if the prefix occurs more than once in the slice.
    """
    prefixes, salts, refs, positions, prefix_counts = [], [], [], [], Counter()
    for ref, text in zip(texts["text_ref"].to_pylist(), texts["text"].to_pylist()):
        starts = [anchor for anchor, _, _ in anchors.runs(text)]
        text_prefixes = [text[start : start + anchors.depth] for start in starts]
        start_by_prefix = dict(zip(text_prefixes, starts))
        prefixes += start_by_prefix
        salts += [prefix_counts.get(prefix, 0) for prefix in start_by_prefix]
        refs += [ref] * len(start_by_prefix)
        positions += start_by_prefix.values()
        prefix_counts.update(text_prefixes)
    return pa.record_batch(
        {
            "head": pa.array(prefixes, pa.binary()),
            "salt": pa.array(salts, pa.int32()),
            "text_ref": pa.array(refs, pa.int64()),
            "position": pa.array(positions, pa.int32()),
            "is_tied": pa.array(
                [prefix_counts[prefix] > 1 for prefix in prefixes], pa.bool_()
            ),
        }
    )


def _merge_join_arrays(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two arrays' representative suffixes into columns ``one`` and ``other``."""
    location = struct("text_ref", "position")
    left_suffixes = (
        left_df.filter("leads")
        .select(*_SORT_COLUMNS, location.alias("one"))
        .hint("merge")
    )
    return left_suffixes.join(
        right_df.filter("leads").select(*_SORT_COLUMNS, location.alias("other")),
        _SORT_COLUMNS,
        how,
    )


def _find_level_matches(batch_df: DataFrame, level_df: DataFrame) -> DataFrame:
    return _merge_join_arrays(batch_df, level_df, "inner").select(
        "head", inline(array("one", "other"))
    )


def _merged(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
    joined_df = _merge_join_arrays(older_df, newer_df, "full").withColumn(
        "place", coalesce("one", "other")
    )
    return joined_df.selectExpr(
        *_SORT_COLUMNS, "place.*", "false AS is_tied", "true AS leads"
    )
