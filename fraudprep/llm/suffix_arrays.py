"""Vectorized construction of suffix and longest common prefix (LCP) arrays for a symbol sequence."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane,
    2007), so text with few repeats finishes in two or three progressively smaller rounds.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    rank = np.full(size + 1, -1)
    tied_indices = np.arange(size)
    keys = symbols[suffix_array]
    depth = 1
    while len(tied_indices):
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffix_array[tied_indices]] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        tied_indices = tied_indices[~(is_group_start & np.r_[is_group_start[1:], True])]
        tied_suffixes = suffix_array[tied_indices]
        keys = (
            rank[tied_suffixes] * (size + 1)
            + rank[np.minimum(tied_suffixes + depth, size)]
        )
        sort_order = np.argsort(keys)
        suffix_array[tied_indices], keys, depth = (
            tied_suffixes[sort_order],
            keys[sort_order],
            2 * depth,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor.

    Symbols must be non-negative. Most values are reducible: they equal the value at the previous
    text position minus one. Only the irreducible values are computed by direct comparison, and
    they sum to O(n log n) in the worst case (Karkkainen, Manzini and Puglisi, 2009).
    """
    size, padded = len(symbols), np.r_[symbols, -1]
    predecessors = np.empty(size, np.int64)
    match_ends = np.arange(size)
    predecessors[suffix_array] = np.r_[size, suffix_array][:size]
    first_symbol_matches = padded[predecessors] == symbols
    is_reducible = np.r_[
        False, first_symbol_matches[:-1] & (predecessors[:-1] + 1 == predecessors[1:])
    ]
    active = np.flatnonzero(first_symbol_matches & ~is_reducible)
    step = 1
    match_ends[active] += 1
    while len(active):
        positions = match_ends[active] + np.arange(step)[:, None]
        predecessor_positions = positions + (predecessors[active] - active)
        mismatches = padded.take(positions, mode="clip") != padded.take(
            predecessor_positions, mode="clip"
        )
        has_mismatch = mismatches.any(axis=0)
        match_ends[active] += np.where(has_mismatch, mismatches.argmax(axis=0), step)
        active, step = active[~has_mismatch], 2 * step
    return (np.maximum.accumulate(match_ends) - np.arange(size))[suffix_array]


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated substrings not contained in a longer repeat.

    The longest repeat starting at a suffix is given by the deepest LCP interval containing it,
    whose depth is the larger of the LCPs with its two neighbours. That occurrence is maximal
    unless it is contained in the one starting a symbol earlier. Occurrences may overlap and are
    sorted by start position.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.r_[build_lcp_array(symbols, suffix_array), 0]
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (repeat_lengths >= min_length)
        & (repeat_lengths >= np.r_[0, repeat_lengths][:-1])
    )
    return starts, repeat_lengths[starts]
