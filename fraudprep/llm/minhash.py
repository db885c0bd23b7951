"""Shingling, MinHash signatures and the Bayesian candidate filter used per Jaccard join tile."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from fraudprep.llm.texts import split_words

HASHES_PER_BAND = 5
HASHES_PER_STEP = 25
SIGNATURE_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
_BITSET_BATCH_WORDS = 1 << 18


def hash_shingles(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's lowercased word shingles.

    A non-empty text with fewer than ``words_per_shingle`` words produces a single shingle.
    """
    words, text_indices = split_words(texts)
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.array(
        [xxhash.xxh3_64_intdigest(w.lower().encode()) for w in vocab], np.uint64
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    for start, stop in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        window_size = max(min(words_per_shingle, stop - start), 1)
        shingles = np.zeros(stop - start - window_size + 1, np.uint64)
        for offset in range(start, start + window_size):
            shingles ^= word_hashes[offset : offset + len(shingles)]
            shingles *= _HASH_MULTIPLIER
        yield shingles


def compute_threshold_posteriors(threshold: float, num_compared: int) -> list[float]:
    """Return the posterior probability that similarity >= ``threshold``, indexed by match count.

    Under a uniform prior, m matches in n hashes give Beta(m + 1, n - m + 1), whose upper tail is
    the lower tail of a binomial with n + 1 trials (Satuluri and Parthasarathy, VLDB 2012).
    """
    trials = num_compared + 1
    binomial_pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return list(accumulate(binomial_pmf))


@dataclass(frozen=True)
class BayesianFilter:
    """Prunes signature pairs that are unlikely to reach a similarity threshold.

    Each entry in ``steps`` is the cumulative number of hashes compared and the minimum number of
    matches required at that point.
    """

    multipliers: np.ndarray
    steps: list[tuple[int, int]]

    @classmethod
    def for_threshold(cls, threshold: float, tolerance: float) -> "BayesianFilter":
        """Build a filter with enough bands to limit the miss rate at ``threshold`` to ``tolerance``."""
        band_miss_prob = max(1 - threshold**HASHES_PER_BAND, tolerance)
        num_hashes = HASHES_PER_BAND * math.ceil(
            math.log(tolerance) / math.log(band_miss_prob)
        )
        steps = []
        for num_compared in [
            *range(HASHES_PER_STEP, num_hashes, HASHES_PER_STEP),
            num_hashes,
        ]:
            min_matches = sum(
                prob < tolerance
                for prob in compute_threshold_posteriors(threshold, num_compared)
            )
            steps.append((num_compared, min(min_matches, num_compared)))
        multipliers = [
            xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(num_hashes)
        ]
        return cls(np.array(multipliers, np.uint32)[:, None], steps)

    @property
    def bands(self) -> int:
        return len(self.multipliers) // HASHES_PER_BAND

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return 16 bits of the minimum hash under each permutation of the odd 32-bit integers."""
        values = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(self.multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self.multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype(SIGNATURE_TYPE).tobytes()

    def survivors(self, signatures: Sequence[bytes], pair_mask: np.ndarray) -> tuple:
        """Return left and right indices of ``pair_mask`` pairs that share a band and pass pruning."""
        hashes = np.frombuffer(b"".join(signatures), SIGNATURE_TYPE).reshape(
            len(signatures), -1
        )
        powers = _HASH_MULTIPLIER ** np.arange(1, HASHES_PER_BAND + 1, dtype=np.uint64)
        band_hashes = hashes.reshape(len(hashes), -1, HASHES_PER_BAND) @ powers
        rows = np.flatnonzero(pair_mask.any(axis=1))
        columns = np.flatnonzero(pair_mask.any(axis=0))
        shares_band = (band_hashes[rows, None] == band_hashes[None, columns]).any(
            axis=2
        )
        left, right = np.nonzero(shares_band & pair_mask[np.ix_(rows, columns)])
        left, right, matches, start = (
            rows[left],
            columns[right],
            np.zeros(len(left), int),
            0,
        )
        for num_compared, min_matches in self.steps:
            step_hashes = hashes[:, start:num_compared]
            matches += np.count_nonzero(step_hashes[left] == step_hashes[right], axis=1)
            keep_mask = matches >= min_matches
            start = num_compared
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


def jaccard_similarity(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of set pairs, using bitsets over shared values only."""
    sizes = np.array([len(values) for values in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    word_indices, bit_offsets = np.divmod(np.cumsum(counts > 1)[codes[is_shared]], 64)
    bitsets = np.zeros((len(sets), word_indices.max(initial=0) + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (set_indices, word_indices),
        np.uint64(1) << bit_offsets.astype(np.uint64),
    )

    intersection = np.zeros(len(left))
    batch_size = max(_BITSET_BATCH_WORDS // bitsets.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        intersection[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return intersection / (sizes[left] + sizes[right] - intersection)
