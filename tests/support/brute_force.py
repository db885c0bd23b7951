"""Brute-force reference implementations of the library's distributed computations."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np

from fraudprep.schemas import Dataset


def compute_training_sizes(labels: Sequence[int]) -> dict[int, int]:
    """Return the training row count for each binary label in a stratified 80/20 split."""
    train_size = len(labels) - math.ceil(len(labels) / 5)
    exact_positives = Fraction(Counter(labels)[1] * train_size, len(labels))
    positive_count = math.floor(exact_positives) + (
        exact_positives % 1 > Fraction(1, 2)
    )
    return {0: train_size - positive_count, 1: positive_count}


def encode(rows: Sequence[dict], train_rows: Sequence[dict], dataset: Dataset) -> dict:
    """Return feature vectors by ``txn_id``, with scaling and one-hot encoding fit on ``train_rows``."""
    columns = []
    for name in dataset.numeric:
        train_values = np.array(
            [row[name] for row in train_rows if row[name] is not None], float
        )
        scale = train_values.std() if np.ptp(train_values) else 1.0
        columns.append(
            (np.array([row[name] for row in rows], float) - train_values.mean()) / scale
        )
    for name in dataset.categorical:
        categories = sorted(
            {row[name] for row in train_rows}, key=lambda value: (value is None, value)
        )
        columns += [
            [row[name] == category for row in rows] for category in categories[1:]
        ]
    return dict(zip((row["txn_id"] for row in rows), np.column_stack(columns)))


def nearest(
    vectors: Mapping[int, Sequence[float]], k: int = 5
) -> dict[int, dict[int, float]]:
    """Map each key to its ``k`` nearest neighbours and their distances, nearest first."""
    keys = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = {}
    for key, vector in vectors.items():
        distances = np.linalg.norm(matrix - vector, axis=1)
        indices = np.lexsort((keys, distances.round(9)))
        indices = indices[keys[indices] != key][:k]
        neighbours[key] = dict(zip(keys[indices].tolist(), distances[indices].tolist()))
    return neighbours


def roc_auc(rows: Sequence[Mapping]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    negatives, positives = (
        [row["score"] for row in rows if row["label"] == label] for label in (0, 1)
    )
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
