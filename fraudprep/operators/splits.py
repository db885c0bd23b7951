"""Seeded, stratified train/test splits and cross-validation folds with exact sizes.

Each row gets a seeded hash of its key. The rows of each label are split at order statistics of
those hashes, which avoids ranking or shuffling rows and makes the result independent of file layout.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, shiftright, when

from fraudprep.errors import InputError
from fraudprep.functions.draws import random_bits
from fraudprep.settings import SLICE_ROWS

MAX_LABELS = 100
# Each radix pass resolves this many of a target hash's 64 bits, or all of the remaining bits.
BITS_PER_PASS = 10


class SplitResult(NamedTuple):
    """The ``rows`` with a ``split`` column, and the training row count per label (``quotas``)."""

    rows: DataFrame
    quotas: Mapping[int, int]


def count_rows_by_label(rows: DataFrame, label: str) -> dict[int, int]:
    """Return the row count for each label."""
    return dict(_collect_label_rows(rows.groupBy(label).count(), rows_each=1))


def compute_train_counts(
    label_counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Return the training row count per label, holding out ``test_share`` of all rows, rounded up.

    Uses the largest remainder method: each label gets its proportional share, rounded down, and
    leftover rows go to the largest remainders. Ties go to the lower label value.
    """
    total_count = sum(label_counts.values())
    test_count = math.ceil(total_count * Fraction(str(test_share)))
    train_count = total_count - test_count
    if 1 in label_counts.values():
        raise InputError("a label with a single row cannot be on both sides of a split")
    if min(train_count, test_count) < len(label_counts):
        raise InputError(
            f"{total_count} rows are too few to give each side {len(label_counts)} labels"
        )

    train_counts = {
        label: count * train_count // total_count
        for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(label_counts[label] * train_count % total_count), label),
    )
    for label in by_remainder[: train_count - sum(train_counts.values())]:
        train_counts[label] += 1
    return train_counts


def stratified_split(
    rows: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42
) -> SplitResult:
    """Add a ``split`` column (``train`` or ``test``), sized by :func:`compute_train_counts`.

    ``key`` must be unique. ``rows`` is scanned several times, so it should be cheap to scan.
    """
    selector = _RadixSelector(rows, label, random_bits(key, seed, "split"))
    train_counts = compute_train_counts(selector.counts, test_share)
    split_index = selector.part_number(
        {value: [count] for value, count in train_counts.items()}
    )
    return SplitResult(
        rows.withColumn("split", when(split_index == 0, "train").otherwise("test")),
        train_counts,
    )


def assign_stratified_folds(
    rows: DataFrame, key: str, label: str, folds: int, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a label, fold sizes differ by at most one row."""
    selector = _RadixSelector(rows, label, random_bits(key, seed, "fold"))
    if any(count < folds for count in selector.counts.values()):
        raise InputError(
            f"every label needs at least {folds} rows to be in {folds} folds"
        )
    boundary_ranks = {
        value: [count * fold // folds for fold in range(1, folds)]
        for value, count in selector.counts.items()
    }
    return rows.withColumn("fold", selector.part_number(boundary_ranks))


def _collect_label_rows(df: DataFrame, rows_each: int) -> list[Row]:
    """Collect a small DataFrame, checking its first (label) column for cardinality and nulls."""
    rows = df.take(MAX_LABELS * rows_each + 1)
    label = df.columns[0]
    label_values = {row[0] for row in rows}
    if len(label_values) > MAX_LABELS:
        raise InputError(
            f"{label} has more than {MAX_LABELS} values, too many for a label"
        )
    if None in label_values:
        raise InputError(f"{label} is null on some rows")
    return rows


class _Wanted(NamedTuple):
    """A selection target: the hash at ``rank`` among a label's ``size`` hashes with ``prefix``."""

    label: int
    prefix: int
    rank: int
    size: int

    @classmethod
    def locate(cls, label: int, rank: int, histogram: Mapping[int, int]) -> "_Wanted":
        for prefix, bin_size in sorted(histogram.items()):
            if rank < bin_size:
                return cls(label, prefix, rank, bin_size)
            rank -= bin_size
        raise RuntimeError("the rows changed while they were being divided")

    def narrowed(self, histogram: Mapping[int, int], new_bits: int) -> "_Wanted":
        """Refine this target using a histogram of prefixes that are ``new_bits`` longer."""
        child_bins = {
            prefix: size
            for prefix, size in histogram.items()
            if prefix >> new_bits == self.prefix
        }
        return self.locate(self.label, self.rank, child_bins)


class _RadixSelector:
    """Finds the hashes at given ranks by radix selection on histograms of their leading bits."""

    def __init__(self, rows: DataFrame, label: str, row_hash: Column):
        self._label, self._draw = label, row_hash
        self._draws = rows.select(label, row_hash.alias("_draw"))
        self._coarse = self._histograms(
            self._draws, 64 - BITS_PER_PASS, 2**BITS_PER_PASS
        )
        self.counts = {
            value: sum(histogram.values()) for value, histogram in self._coarse.items()
        }

    def part_number(self, boundary_ranks: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's zero-based split index.

        ``boundary_ranks`` maps each label to the starting ranks of all splits after the first.
        """
        targets = [
            _Wanted.locate(label, rank, self._coarse[label])
            for label, ranks in boundary_ranks.items()
            for rank in ranks
            if rank < self.counts[label]
        ]
        remaining_bits, collect_limit = 64 - BITS_PER_PASS, SLICE_ROWS.read(
            self._draws.sparkSession
        )
        while targets and remaining_bits:
            prefix_filter = " OR ".join(
                f"({self._label} = {target.label} AND shiftright(_draw, {remaining_bits}) = {target.prefix})"
                for target in targets
            )
            candidate_count = sum(target.size for target in targets)
            new_bits = (
                remaining_bits
                if candidate_count <= collect_limit
                else min(BITS_PER_PASS, remaining_bits)
            )
            remaining_bits -= new_bits
            max_bins = max(collect_limit, len(targets) * 2**BITS_PER_PASS)
            histograms = self._histograms(
                self._draws.filter(prefix_filter), remaining_bits, max_bins
            )
            targets = [
                target.narrowed(histograms[target.label], new_bits)
                for target in targets
            ]

        boundary_conditions = (
            (col(self._label) == target.label) & (self._draw >= target.prefix)
            for target in targets
        )
        return sum((condition.cast("int") for condition in boundary_conditions), lit(0))

    def _histograms(
        self, hashes_df: DataFrame, remaining_bits: int, max_bins: int
    ) -> dict[int, dict]:
        bins_df = hashes_df.groupBy(
            self._label, shiftright("_draw", remaining_bits)
        ).count()
        histograms = defaultdict(dict)
        for label, prefix, bin_size in _collect_label_rows(bins_df, max_bins):
            histograms[label][prefix] = bin_size
        return histograms
