"""Tests for SMOTE oversampling."""

import re
from collections import Counter

import pytest

from fraudprep.functions.vectors import VectorLayout
from fraudprep.operators.smote import Smote
from tests.support.frames import get_query_plan


def run_smote(session, row_count, label_expr, partitions=2, seed=42):
    """Run SMOTE on points along y = 2x, where x is the row ID, and return the sorted samples."""
    df = session.range(0, row_count, numPartitions=partitions).selectExpr(
        "id", f"{label_expr} AS label", "array(double(id), 2d * id) AS features"
    )
    return sorted(Smote(VectorLayout(2), seed=seed).balance(df, "id").collect())


def test_oversamples_minority_classes_by_interpolating_within_class(session):
    samples = run_smote(
        session, 40, "CASE WHEN id < 6 THEN 2 WHEN id < 20 THEN 0 ELSE 1 END"
    )
    assert Counter(sample.label for sample in samples) == {0: 20, 1: 20, 2: 20}
    originals, synthetic = samples[:40], samples[40:]
    assert [sample.features["values"] for sample in originals] == [
        [x, 2 * x] for x in range(40)
    ]
    assert [sample.sample_id for sample in synthetic] == list(range(1, 21))
    for sample in synthetic:
        assert originals[sample.base_id].label == sample.label
        assert originals[sample.neighbour_id].label == sample.label
        x = sample.base_id + sample.step * (sample.neighbour_id - sample.base_id)
        assert sample.features["values"] == pytest.approx([x, 2 * x])


def test_bases_neighbours_and_steps_are_sampled_uniformly(spark):
    synthetic = [
        sample
        for sample in run_smote(spark, 15_012, "int(id < 6)")
        if sample.is_synthetic
    ]
    pair_counts = Counter((sample.base_id, sample.neighbour_id) for sample in synthetic)
    assert list(pair_counts.values()) == pytest.approx([500] * 30, rel=0.2)
    step_histogram = Counter(int(sample.step * 10) for sample in synthetic)
    assert step_histogram == pytest.approx(dict.fromkeys(range(10), 1500), rel=0.1)


def test_samples_depend_on_seed_but_not_on_partitioning_or_limits(spark, strained):
    samples = run_smote(spark, 300, "int(id % 4 = 0)")
    assert run_smote(strained, 300, "int(id % 4 = 0)", partitions=7) == samples
    assert run_smote(spark, 300, "int(id % 4 = 0)", seed=1) != samples


def test_small_balanced_classes_are_not_oversampled(spark):
    assert [sample.is_synthetic for sample in run_smote(spark, 4, "int(id % 2)")] == [
        False
    ] * 4


def test_raises_when_class_has_too_few_neighbours(spark):
    with pytest.raises(ValueError, match="label 1 has 5 rows"):
        run_smote(spark, 25, "int(id < 5)")


def test_raises_when_class_is_missing(spark):
    with pytest.raises(ValueError, match="label 1 has 0 rows"):
        run_smote(spark, 25, "0")


def test_base_and_neighbour_vectors_are_never_shuffled_together(strained):
    df = strained.range(40).selectExpr(
        "id", "int(id < 12) label", "array(double(id)) features"
    )
    plan = get_query_plan(Smote(VectorLayout(1)).balance(df, "id"))
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    base_exchanges = [node for node in exchanges if "base#" in node]
    assert base_exchanges and not any(
        "neighbour" in node or "far_end" in node for node in base_exchanges
    )
