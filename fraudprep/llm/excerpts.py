"""Extract the text around matched suffixes and find duplicate windows in it.

An excerpt is a run of consecutive windows that share an anchor. ``lead`` is the anchor's offset in
the excerpt, and ``starts`` lists the excerpt's offsets in its source text. Identical windows always
belong to excerpts with the same ``core``.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from fraudprep.llm.anchors import AnchorSelector
from fraudprep.llm.texts import get_bytes_and_offsets, get_lengths

EXCERPT_SCHEMA = "key binary, core long, lead int, excerpt binary, starts array<int>"
SPAN_SCHEMA = "key binary, start int, end int"

_EXCERPT_TYPES = pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32())


def extract_excerpts(batch: pa.RecordBatch, selector: AnchorSelector) -> pa.RecordBatch:
    """Extract excerpts for anchors whose prefix matches a suffix at one of a text's ``positions``."""
    rows = []
    for key, text, positions in zip(
        *(batch[name].to_pylist() for name in batch.schema.names)
    ):
        starts_by_excerpt = defaultdict(list)
        for start, *excerpt in _iter_excerpts(text, positions, selector):
            starts_by_excerpt[(key, *excerpt)].append(start)
        rows += [(*excerpt, starts) for excerpt, starts in starts_by_excerpt.items()]
    columns = [
        pa.array([row[i] for row in rows], arrow_type)
        for i, arrow_type in enumerate(_EXCERPT_TYPES)
    ]
    return pa.record_batch(columns, ["key", "core", "lead", "excerpt", "starts"])


def _iter_excerpts(
    text: bytes, positions: list[int], selector: AnchorSelector
) -> Iterator[tuple]:
    """Yield ``(start, core_id, lead, excerpt)`` for each excerpt of a matching anchor.

    Every window extends far to the left or right of its anchor, and its core comes from that side.
    The core is thus much longer than the sorted prefix, so common phrases don't cause skew. All
    windows in an excerpt contain the core, so it can be shuffled as a zero-padded 128-bit digest.
    """
    length = selector.length
    depth = selector.depth
    half = selector.choices // 2
    prefixes = {text[position : position + depth] for position in positions}
    for anchor, run_start, run_end in selector.runs(text):
        if text[anchor : anchor + depth] in prefixes:
            split_point = min(max(anchor - half + 1, run_start), run_end)
            for start, end, core_start, core_end in (
                (run_start, split_point, anchor - half, anchor + depth),
                (
                    split_point,
                    run_end,
                    anchor,
                    min(anchor + length - half + 1, anchor + length),
                ),
            ):
                if start < end:
                    core = text[core_start:core_end]
                    digest = xxhash.xxh3_128_digest(core)
                    core = (
                        digest.ljust(len(core), b"\0")
                        if len(core) >= len(digest)
                        else core
                    )
                    excerpt = (
                        text[start:core_start]
                        + core
                        + text[core_end : end + length - 1]
                    )
                    core_id = int.from_bytes(digest[:8], "little", signed=True)
                    yield start, core_id, anchor - start, excerpt


def find_repeats_in_sorted_excerpts(
    batches: Iterator[pa.RecordBatch], selector: AnchorSelector
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows. The input excerpts must be sorted by ``core``."""
    pending = []
    for batch in batches:
        excerpts = pa.concat_batches([*pending, batch])
        cores = excerpts["core"].to_numpy()
        last_group_start = np.searchsorted(cores, cores[-1])
        yield _find_repeated_windows(excerpts[:last_group_start], selector)
        pending = [excerpts[last_group_start:]]
    yield from (_find_repeated_windows(excerpts, selector) for excerpts in pending)


def _find_repeated_windows(
    excerpts: pa.RecordBatch, selector: AnchorSelector
) -> pa.RecordBatch:
    """Find repeated windows by sorting each side of the anchors and scanning the LCP arrays.

    Two windows that start ``lookback`` bytes before their anchors are equal if and only if they
    share that many bytes to the left and the rest to the right. This avoids pairwise comparisons.
    """
    length = selector.length
    max_lookback = selector.choices - 1
    data, offsets = get_bytes_and_offsets(excerpts["excerpt"])
    leads = excerpts["lead"].to_numpy()
    min_lookbacks = leads - (np.diff(offsets) - length)
    windows = sliding_window_view(np.pad(data, length), length)
    right_ranks, right_lcp = _compute_ranks_and_lcp(
        windows[offsets[:-1] + leads + length]
    )
    left_ranks, left_lcp = _compute_ranks_and_lcp(
        windows[offsets[:-1] + leads][:, ::-1].copy()
    )

    is_repeated = np.zeros((len(excerpts), max_lookback + 3), bool)
    repeats_within_text = get_lengths(excerpts["starts"]) > 1
    for lookback in range(max_lookback + 1):
        rows = np.flatnonzero((min_lookbacks <= lookback) & (lookback <= leads))
        right_groups = np.cumsum(right_lcp < length - lookback)[right_ranks[rows]]
        left_groups = np.cumsum(left_lcp < lookback)[left_ranks[rows]]
        composite_keys = right_groups * (len(excerpts) + 1) + left_groups
        _, window_ids, counts = np.unique(
            composite_keys, return_inverse=True, return_counts=True
        )
        is_repeated[rows, 1 + leads[rows] - lookback] = (
            counts[window_ids] > 1
        ) | repeats_within_text[rows]
    rows, boundaries = np.nonzero(is_repeated[:, 1:] != is_repeated[:, :-1])
    return windows_to_spans(
        excerpts, rows[::2], boundaries[::2], boundaries[1::2] - 1 + length
    )


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the longest common prefix (LCP) array, indexed by rank."""
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
    sorted_strings = strings[order]
    mismatches = np.pad(
        sorted_strings != np.roll(sorted_strings, 1, axis=0),
        ((0, 0), (0, 1)),
        constant_values=True,
    )
    return np.argsort(order), mismatches.argmax(axis=1)


def windows_to_spans(
    excerpts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert disjoint runs of windows within excerpts to merged byte spans in the source texts."""
    occurrences = excerpts["starts"].take(rows)
    run_indices = pc.list_parent_indices(occurrences).to_numpy()
    excerpt_starts = occurrences.flatten().to_numpy()
    keys = excerpts["key"].dictionary_encode()
    key_indices = keys.indices.to_numpy()[rows]
    spans = np.stack(
        [
            excerpt_starts + ends[run_indices],
            excerpt_starts + starts[run_indices],
            key_indices[run_indices],
        ]
    )
    ends, starts, key_indices = spans[:, np.lexsort(spans)].astype(np.int32)
    is_boundary = (key_indices[1:] != key_indices[:-1]) | (starts[1:] > ends[:-1])
    is_span_start = np.r_[True, is_boundary][: len(ends)]
    is_span_end = np.r_[is_boundary, True][: len(ends)]
    columns = [
        keys.dictionary.take(key_indices[is_span_start]),
        starts[is_span_start],
        ends[is_span_end],
    ]
    return pa.record_batch(columns, ["key", "start", "end"])
