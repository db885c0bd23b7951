"""Quality filters that reject short or repetitive documents using a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fraudprep.llm.suffix_arrays import find_maximal_repeats
from fraudprep.llm.texts import (
    per_slice,
    temp_column_name,
    split_words,
    sanitized_text,
    with_struct_fields,
)

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_passage_words",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for filtering out short or repetitive documents.

    Words are split on ASCII whitespace and compared without normalization. Repeats may overlap.

    A document fails the base rules if it has fewer than ``min_words`` words, or if repeats of at
    least ``phrase_words`` words cover more than ``max_phrase_percent`` of its words. It is also
    rejected if repeats of at least ``passage_words`` words cover more than ``max_passage_percent``,
    or if its longest repeat exceeds both ``max_repeat_words`` and ``max_repeat_percent`` of its
    words. The defaults tolerate a short page whose header is repeated as its footer.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_passage_percent: int = 45
    max_repeat_words: int = 50
    max_repeat_percent: int = 20

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``METRIC_COLUMNS``, ``base_failed`` and ``kept``. Values at a threshold pass.

        ``n_repeat_words`` and ``n_passage_words`` count the words covered by repeated phrases and
        passages respectively, including first occurrences. ``longest_repeat`` is 0 if there are
        neither. Null or empty text gets 0 for every metric and fails.
        """
        metrics_col = temp_column_name()
        metrics_df = docs.withColumn(metrics_col, self._measures())
        return with_struct_fields(
            metrics_df, self._with_verdict(col(metrics_col))
        ).drop(metrics_col)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`judge` marks as ``kept``."""
        metrics_col = temp_column_name()
        metrics_df = docs.withColumn(metrics_col, self._measures())
        return metrics_df.filter(self._with_verdict(col(metrics_col))["kept"]).drop(
            metrics_col
        )

    def _with_verdict(self, metrics: Column) -> Column:
        def exceeds_percent(metric_name: str, percent: int) -> Column:
            return 100 * metrics[metric_name] > percent * metrics["n_words"]

        is_short = metrics["n_words"] < self.min_words
        base_failed = is_short | exceeds_percent(
            "n_repeat_words", self.max_phrase_percent
        )
        has_long_repeat = metrics["longest_repeat"] > self.max_repeat_words
        is_rejected = (
            base_failed
            | exceeds_percent("n_passage_words", self.max_passage_percent)
            | (
                has_long_repeat
                & exceeds_percent("longest_repeat", self.max_repeat_percent)
            )
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~is_rejected
        )

    def _measures(self) -> Column:
        schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
        return per_slice(self._measure_slice, schema, sanitized_text())

    def _measure_slice(self, texts: pa.Array) -> list:
        words, doc_indices = split_words(texts)
        word_ids = words.indices.to_numpy()
        # Give each document a disjoint symbol range, so one suffix array covers the whole slice and
        # no repeat crosses a document boundary.
        symbols = doc_indices * len(words.dictionary) + word_ids
        starts, lengths = find_maximal_repeats(
            symbols, min(self.phrase_words, self.passage_words)
        )

        def sum_by_doc(
            indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(indices, weights, len(texts)).astype(np.int64)

        def count_covered_words(min_length: int) -> np.ndarray:
            span_starts = starts[lengths >= min_length]
            span_ends = (starts + lengths)[lengths >= min_length]
            return sum_by_doc(
                doc_indices[span_starts],
                span_ends - np.maximum(span_starts, np.r_[0, span_ends][:-1]),
            )

        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_repeat, doc_indices[starts], lengths)
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            sum_by_doc(doc_indices),
            sum_by_doc(
                doc_indices, pc.utf8_length(words.dictionary).to_numpy()[word_ids]
            ),
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts],
            [_count_duplicate_lines(text) for text in encoded_texts],
            count_covered_words(self.phrase_words),
            count_covered_words(self.passage_words),
            longest_repeat,
        ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
