"""Versioned tables and fitted artifacts that are fully overwritten on each write."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Generic, Protocol, Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from fraudprep.operators.checkpoints import checkpoint_with_count
from fraudprep.settings import SHUFFLE_PARTITIONS
from fraudprep.sources.csv_files import ROWS_PER_FILE, read_header, read_csv, write_csv
from fraudprep.sources.lines import with_row_numbers
from fraudprep.sources.versions import VersionedFolder

# Spark zero-pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_ORDERED_PARTITIONS = 100_000


class ParquetTable(VersionedFolder):
    """A table that stores each version as a directory of Parquet files."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, and return the data read back from storage."""
        with self.new_version() as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current())

    def read_or_create(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, creating it from ``build_initial_df()`` if it does not exist."""
        return self.read() if self.live() else self.replace(build_initial_df())


@dataclass(frozen=True)
class CsvTable(VersionedFolder):
    """A versioned CSV table. Column types come from ``types`` and default to ``other_type``."""

    types: Mapping[str, str]
    other_type: str = "string"
    rows_per_file: int = ROWS_PER_FILE

    def replace(
        self,
        df: DataFrame,
        order: Sequence[Column | str] = (),
        is_range_partitioned: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df``, and return the data read back from storage.

        With an ``order``, rows are sorted within each file and across files in name order. Set
        ``is_range_partitioned`` to skip the shuffle if ``df`` is already partitioned by that order.
        """
        if order and not is_range_partitioned:
            df, row_count = checkpoint_with_count(df)
            df = df.repartitionByRange(self.ordered_files(row_count), *order)
        if order:
            df = df.sortWithinPartitions(*order)
        with self.new_version() as path:
            # Sorted output uses one file per partition, as multiple files would not sort by name.
            write_csv(df, path, 0 if order else self.rows_per_file)
        return self._read(path, df.columns)

    def ordered_files(self, row_count: int) -> int:
        """Return the number of output files for a sorted write of ``row_count`` rows."""
        num_files = max(
            math.ceil(row_count / self.rows_per_file),
            SHUFFLE_PARTITIONS.read(self.spark),
        )
        return min(num_files, MAX_ORDERED_PARTITIONS)

    def read(self) -> DataFrame:
        path = self.current()
        return self._read(path, read_header(self.spark, path))

    def read_numbered(self) -> DataFrame:
        """Read the table with a leading 1-based ``row_no``, counted across files in name order."""
        numbered_df = with_row_numbers(self.read(), "row_no", restart_per_file=False)
        return numbered_df.select("row_no", expr("* EXCEPT (row_no, file_path)"))

    def _read(self, path: str, header: Sequence[str]) -> DataFrame:
        columns = {name: self.types.get(name, self.other_type) for name in header}
        return read_csv(self.spark, path, columns, mode="FAILFAST")


class Saveable(Protocol):
    """An object that can be saved to a new directory and loaded from it."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...

    def save(self, spark: SparkSession, path: str) -> None: ...


State = TypeVar("State", bound=Saveable)


@dataclass(frozen=True)
class ArtifactStore(VersionedFolder, Generic[State]):
    """Versioned storage for a fitted artifact, such as a scaler or model, reused by later jobs."""

    kind: type[State]

    def replace(self, artifact: State) -> State:
        with self.new_version() as path:
            artifact.save(self.spark, path)
        return artifact

    def load(self) -> State:
        return self.kind.load(self.spark, self.current())

    def load_or_learn(self, fit: Callable[[], State]) -> State:
        """Load the saved artifact, or save and return the result of ``fit()`` if there is none."""
        return self.load() if self.live() else self.replace(fit())
