"""What one task of the neighbour search computes on its own tile of compact vectors.

The first ``numeric`` axes of a vector are numbers. The others hold the position of a category's
indicator, or a negative number where there is none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Distances that agree to this many decimals tie, so the last bits of a sum never decide a rank.
DISTANCE_DECIMALS = 9
TIE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS

# A matrix product of this size stays in the processor's cache.
CANDIDATE_BLOCK_SIZE = 512
QUERY_BLOCK_SIZE = 512
SPLIT_SAMPLE_SIZE = 256


class CellTree:
    """A k-d tree whose leaves, the cells, divide the whole vector space. Node 0 is the root."""

    def __init__(
        self, points: np.ndarray, numeric: int, most_per_cell: float, fewest: int
    ):
        """Cut until cells hold ``most_per_cell`` of the points, but never fewer than ``fewest``."""
        parts, nodes = [points], []
        while len(nodes) < len(parts):
            part, parts[len(nodes)] = parts[len(nodes)], None
            cut = (
                _find_best_split(part, numeric, fewest)
                if len(part) > most_per_cell
                else None
            )
            if cut:
                is_low = part[:, cut[0]] <= cut[1]
                nodes.append((*cut, len(parts)))
                parts += [part[is_low], part[~is_low]]
            else:
                # A cell is its own lower child, and nothing lies above its threshold.
                nodes.append((0, np.inf, len(nodes)))
        self._axis, self._threshold, self._child = map(np.array, zip(*nodes))
        self._low = np.full((len(nodes), points.shape[1]), np.inf)
        self._high = -self._low
        self._numeric = numeric

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """The cell that holds each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        while (self._child[nodes] != nodes).any():
            nodes = self._child[nodes] + (
                points[rows, self._axis[nodes]] > self._threshold[nodes]
            )
        return nodes.astype(np.int32)

    def set_boxes(
        self, entries: tuple | list, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Take the extent of what the cells hold, indexed by cell or by cell and axis."""
        self._low[entries], self._high[entries] = low, high
        for node, child in reversed(list(enumerate(self._child))):
            if child != node:
                self._low[node] = self._low[child : child + 2].min(axis=0)
                self._high[node] = self._high[child : child + 2].max(axis=0)

    def cells_within(self, points: np.ndarray, radii: np.ndarray) -> Iterator[tuple]:
        """Each cell, with the points whose radius reaches its box and their distances to it."""
        pending = [(0, np.arange(len(points)))]
        while pending:
            node, rows = pending.pop()
            gaps = distances_to_box(
                points[rows], self._low[node], self._high[node], self._numeric
            )
            reaches = gaps <= radii[rows]
            child = self._child[node]
            if not reaches.any():
                continue
            if child == node:
                yield node, rows[reaches], gaps[reaches]
            else:
                pending += [(child, rows[reaches]), (child + 1, rows[reaches])]


def distances_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, numeric: int
) -> np.ndarray:
    """The least distance, between dense vectors, from each point to anything inside the box."""
    squares = np.square(points - np.minimum(np.maximum(points, low), high))
    # Where two categories differ, each indicator that is set adds 1.
    ones = (points[:, numeric:] >= 0).astype(np.int8) + (low[..., numeric:] >= 0)
    squares[:, numeric:] = (squares[:, numeric:] > 0) * ones
    return np.sqrt(squares.sum(axis=1))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as one row each of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != width).any() or not np.isfinite(values).all():
        raise ValueError(
            f"neighbours need vectors of {width} values, none missing or infinite"
        )
    return values.reshape(len(vectors), width)


def find_nearest_in_tile(
    queries: pa.Table, candidates: pa.Table, count: int, numeric: int, width: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Each query's nearest candidates within its radius, and the radius that is left to search.

    A match is ``(rounded, id, distance)``. Matches rank by rounded distance, then by id.
    """
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    points = to_matrix(queries["vector"], width)
    others = to_matrix(candidates["vector"], width)
    radii = queries["radius"].to_numpy().copy()

    def keep_nearest(rows: np.ndarray, ids: np.ndarray, distances: np.ndarray) -> tuple:
        best = np.lexsort((ids, distances.round(DISTANCE_DECIMALS), rows))
        best = best[ids[best] != query_ids[rows[best]]]
        ranks = np.arange(len(best)) - np.searchsorted(rows[best], rows[best])
        furthest = best[ranks == count - 1]
        best = best[ranks < count]
        radii[rows[furthest]] = distances[furthest] + TIE_MARGIN
        return rows[best], ids[best], distances[best]

    found = [(np.empty(0, int), candidate_ids[:0], np.empty(0))]
    for rows, columns in _iter_candidate_blocks(
        points, others, radii, numeric, count + 1
    ):
        left, right = _shortlist_pairs(
            points[rows], others[columns], radii[rows], numeric, count + 1
        )
        rows, columns = rows[left], columns[right]
        distances = distances_to_box(
            points[rows], others[columns], others[columns], numeric
        )
        found.append(keep_nearest(rows, candidate_ids[columns], distances))

    rows, ids, distances = keep_nearest(*map(np.concatenate, zip(*found)))
    matches = pa.StructArray.from_arrays(
        [distances.round(DISTANCE_DECIMALS), ids, distances],
        ["rounded", "id", "distance"],
    )
    offsets = np.searchsorted(rows, np.arange(len(points) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matches), radii


def _find_best_split(
    points: np.ndarray, numeric: int, fewest: int
) -> tuple[int, float] | None:
    """The axis and threshold of an even cut that leaves most points far from the other side."""
    points = points[:: max(len(points) // max(SPLIT_SAMPLE_SIZE, 4 * fewest), 1)]
    middle = np.median(points, axis=0)
    middle_goes_low = (points > middle).sum(axis=0) >= (points < middle).sum(axis=0)
    thresholds = np.where(middle_goes_low, middle, np.nextafter(middle, -np.inf))
    is_low = points <= thresholds
    smaller_side = np.minimum(is_low.sum(axis=0), (~is_low).sum(axis=0))

    low_edge = np.where(is_low, points, points.min(axis=0)).max(axis=0)
    high_edge = np.where(is_low, points.max(axis=0), points).min(axis=0)
    gaps = np.median(np.where(is_low, high_edge - points, points - low_edge), axis=0)
    gaps[numeric:] = np.sqrt(2)
    scores = gaps * smaller_side * (smaller_side >= fewest)
    return (scores.argmax(), thresholds[scores.argmax()]) if scores.any() else None


def _iter_candidate_blocks(
    points: np.ndarray, others: np.ndarray, radii: np.ndarray, numeric: int, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of points and of others that may be near them. ``radii`` may shrink meanwhile."""
    if not len(others):
        return
    tree = CellTree(others, numeric, CANDIDATE_BLOCK_SIZE, count)
    cells = tree.cell_of(others)
    members = {cell: np.flatnonzero(cells == cell) for cell in np.unique(cells)}
    corners = (
        (others[held].min(axis=0), others[held].max(axis=0))
        for held in members.values()
    )
    tree.set_boxes(list(members), *zip(*corners))

    def in_pieces(
        rows: np.ndarray, cell: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(rows), QUERY_BLOCK_SIZE):
            yield rows[start : start + QUERY_BLOCK_SIZE], members[cell]

    # A point without a radius gets one from its own cell first.
    searched = np.where(np.isinf(radii), tree.cell_of(points), -1)
    for cell in members:
        yield from in_pieces(np.flatnonzero(searched == cell), cell)
    for cell, rows, _ in tree.cells_within(points, radii):
        yield from in_pieces(rows[searched[rows] != cell], cell)


def _shortlist_pairs(
    points: np.ndarray, others: np.ndarray, radii: np.ndarray, numeric: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that are sure to include each point's ``count`` nearest others in its radius.

    Distances by matrix product are fast but imprecise near zero, so they only shortlist, with an
    allowance for their largest possible error.
    """
    centre = others[:, :numeric].mean(axis=0)
    positions, first_seen = np.unique(others[:, numeric:].T, return_index=True)
    positions, axes = positions[positions >= 0], numeric + first_seen[
        positions >= 0
    ] // len(others)

    def spelled_out(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numbers = vectors[:, :numeric] - centre
        norms = np.square(numbers).sum(axis=1) + (vectors[:, numeric:] >= 0).sum(axis=1)
        return np.hstack([numbers, vectors[:, axes] == positions]), norms

    (left, left_norms), (right, right_norms) = spelled_out(points), spelled_out(others)
    errors = (
        4 * (left.shape[1] + 3) * np.finfo(float).eps * (left_norms + right_norms.max())
    )
    # The squared distance, less the point's own norm, which does not change its ranking.
    scores = np.column_stack([left, np.ones(len(left))]) @ np.vstack(
        [-2 * right.T, right_norms]
    )

    if np.isinf(radii).any() and len(others) >= count:
        needed = (
            np.partition(scores, count - 1, axis=1)[:, count - 1] + left_norms + errors
        )
        radii = np.minimum(np.sqrt(np.maximum(needed, 0)) + TIE_MARGIN, radii)
    limits = np.square(radii) + errors - left_norms
    return np.divmod(np.flatnonzero(scores <= limits[:, None]), len(others))
