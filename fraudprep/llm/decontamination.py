"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

The corpus and benchmark are normalized the same way: A to Z are lowercased, and a word is a run of
digits, letters and non-ASCII characters. The automaton contains every word n-gram (window) of the
benchmark. Each text is scanned once, without a shuffle, and matches are mapped back to character
offsets in the original text.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    translate,
    xxhash64,
)

from fraudprep.llm.texts import (
    WorkerSingleton,
    merge_spans,
    apply_per_row,
    temp_column_name,
    text_hash,
    sanitized_text,
    with_struct_fields,
)
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.joins import join_lookup
from fraudprep.operators.reshape import union_all

# Matches a word before lowercasing, which doesn't change word boundaries.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_WORD_REGEX = re.compile(WORD_PATTERN)
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_REGEX.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>,"
    " hit_spans array<struct<start: int, end: int>>, contaminated boolean"
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items with an ``item_id`` and text columns ``fields``, such as question and answer.

    Each field is split into sliding windows of ``window_words`` words. A shorter field is a single
    window, and a null or wordless field produces none. Rows with the same id form one item. Items
    with a null id still flag contamination, but are omitted from ``item_ids``.

    An automaton uses about 60 bytes of memory per byte of window text. Windows that exceed
    ``automaton_bytes`` in total are sharded across several automata. Each shard needs its own scan,
    but the result is the same.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = 10
    automaton_bytes: int = 4 << 20

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add columns describing each text's benchmark overlap. Null and empty texts have no words.

        ``n_hit`` counts how many of the ``n_words`` words are in a matched window, and any match
        sets ``contaminated``. ``hit_spans`` holds the matched ranges of the original text, in code
        points. ``item_ids`` lists the matched items, sorted as strings.
        """
        scanned_df, overlap_col = self._scanned(docs)
        return with_struct_fields(scanned_df, col(overlap_col)).drop(overlap_col)

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Drop rows whose text contains any benchmark window."""
        scanned_df, overlap_col = self._scanned(docs)
        return scanned_df.filter(~col(overlap_col)["contaminated"]).drop(overlap_col)

    def _scanned(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Return ``docs`` with an added struct column of scan results, and that column's name."""
        *other_matchers, last_matcher = self._matchers()
        overlap_col = temp_column_name()
        key_col = temp_column_name()
        partial_col = temp_column_name()
        if not other_matchers:
            return (
                docs.withColumn(overlap_col, _scan_for_overlap(last_matcher)),
                overlap_col,
            )
        docs = docs.withColumn(key_col, text_hash(sanitized_text()))
        partial_df = union_all(
            docs.select(key_col, _scan_for_overlap(matcher).alias(partial_col))
            for matcher in other_matchers
        )
        grouped_hits = partial_df.filter(col(partial_col)["contaminated"]).groupBy(
            key_col
        )
        docs = join_lookup(
            docs,
            grouped_hits.agg(collect_set(partial_col).alias(partial_col)),
            [key_col],
        )
        return (
            docs.withColumn(
                overlap_col, _scan_for_overlap(last_matcher, col(partial_col))
            ).drop(key_col, partial_col),
            overlap_col,
        )

    def _matchers(self) -> list[WorkerSingleton["WindowMatcher"]]:
        windows_df = checkpoint(self._windows())
        total_bytes = windows_df.agg(
            F.sum(octet_length(concat_ws(" ", "window", "item_id")))
        ).first()[0]
        num_shards = math.ceil((total_bytes or 1) / self.automaton_bytes)
        shard_id = pmod(xxhash64("window", "item_id"), lit(num_shards))
        shards = (windows_df.filter(shard_id == i).collect() for i in range(num_shards))
        return [
            WorkerSingleton(
                windows_df.sparkSession, WindowMatcher, [*map(tuple, shard)]
            )
            for shard in shards
        ]

    def _windows(self) -> DataFrame:
        texts_df = self.items.select(
            col("item_id").cast("string"), explode(array(*self.fields)).alias("text")
        )
        lowercased = translate(
            sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
        )
        words_df = texts_df.select(
            "item_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("all")
        )
        last_start = greatest(size("all") - self.window_words + 1, lit(1))
        window = array_join(F.slice("all", "start", self.window_words), " ")
        return (
            words_df.filter(size("all") > 0)
            .withColumn("start", explode(sequence(lit(1), last_start)))
            .select(window.alias("window"), "item_id")
            .distinct()
        )


def _scan_for_overlap(
    matcher: WorkerSingleton["WindowMatcher"], *partial_results: Column
) -> Column:
    return apply_per_row(
        lambda *row: matcher.get().scan(*row),
        _OVERLAP_SCHEMA,
        sanitized_text(),
        *partial_results,
    )


class WindowMatcher:
    """Aho-Corasick matcher over normalized bytes. Windows are space-padded to match whole words."""

    def __init__(self, windows: Iterable[tuple[str, str | None]]):
        item_ids_by_pattern = defaultdict(set)
        for window, item_id in windows:
            item_ids_by_pattern[f" {window} ".encode().decode("latin-1")].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            self._automaton.add_word(
                pattern, (len(pattern), frozenset(item_ids - {None}))
            )
        self._automaton.make_automaton()

    def scan(self, text: str, partial_results: list[dict] | None = None) -> tuple:
        """Scan the text and merge its matches with the ``partial_results`` from other shards."""
        words = text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()
        normalized = b" ".join([b"", *words, b""])
        hits = (
            list(self._automaton.iter(normalized.decode("latin-1")))
            if self._automaton
            else []
        )
        if not hits and not partial_results:
            return len(words), 0, [], [], False

        # Word n follows space n, so the spaces at each end of a match give its word range.
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        byte_spans = merge_spans(
            (last + 1 - length, last) for last, (length, _) in hits
        )
        word_spans = [
            tuple(np.searchsorted(space_offsets, byte_span)) for byte_span in byte_spans
        ]
        item_ids = set().union(*{matched_ids for _, (_, matched_ids) in hits})
        word_starts, word_ends = np.array(
            [word.span() for word in _WORD_REGEX.finditer(text)]
        ).T
        for result in partial_results or ():
            item_ids.update(result["item_ids"])
            char_spans = result["hit_spans"]
            word_spans += [
                tuple(np.searchsorted(word_starts, [span["start"], span["end"]]))
                for span in char_spans
            ]
        word_spans = merge_spans(word_spans)
        n_hit = sum(stop - start for start, stop in word_spans)
        char_spans = [
            (word_starts[start], word_ends[stop - 1]) for start, stop in word_spans
        ]
        return len(words), n_hit, sorted(item_ids), char_spans, True
