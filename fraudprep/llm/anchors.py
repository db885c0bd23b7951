"""Minimizer sampling of a text's suffixes, so that identical passages always share an anchor."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HASHED_BYTES = 8
# An offset within a batch plus the maximum passage length must fit in 16 bits.
WINDOW_BATCH_SIZE = LONGEST_PASSAGE = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor per ``length``-byte window, among suffixes with ``depth`` bytes inside it.

    The anchor is the minimizer: the suffix whose prefix has the lowest hash, or the leftmost on a
    tie. This depends only on the window's content, so identical windows select the same offset
    (Roberts et al., 2004). Adjacent windows usually share an anchor, which gives about two anchors
    per ``choices`` bytes.
    """

    length: int
    depth: int

    @property
    def choices(self) -> int:
        return self.length - self.depth + 1

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each anchor with the half-open range of window start offsets that select it."""
        for batch_start in range(0, len(text) - self.length + 1, WINDOW_BATCH_SIZE):
            num_windows = min(
                WINDOW_BATCH_SIZE, len(text) - self.length + 1 - batch_start
            )
            prefixes = np.ndarray(
                num_windows + self.choices - 1, "<u8", text, batch_start, (1,)
            )
            min_hashes = ((prefixes * _HASH_MULTIPLIER) >> 32).astype(
                np.uint32
            ) & 0xFFFF0000
            min_hashes |= np.arange(len(prefixes), dtype=np.uint32)
            width = 1
            while width < self.choices:
                step = min(width, self.choices - width)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            change_points = np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
            boundaries = np.concatenate([[0], change_points, [num_windows]])
            anchors = (min_hashes[boundaries[:-1]] & 0xFFFF) + np.int64(batch_start)
            boundaries = (boundaries + batch_start).tolist()
            yield from zip(anchors.tolist(), boundaries, boundaries[1:])
