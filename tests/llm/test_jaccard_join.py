import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fraudprep.llm import queries
from fraudprep.llm.jaccard_join import JaccardJoin
from fraudprep.llm.minhash import (
    BayesianFilter,
    compute_threshold_posteriors,
    hash_shingles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs,
    generate_text,
    table,
    with_conflicting_columns,
)


def mutate_text(text, seed, num_changes):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_changes):
        words[position] = f"new{seed}"
    return " ".join(words)


def brute_force_similarity_classes(rows):
    """Count expected ``(doc_id, class_id, class_size, n_links)`` rows from all overlapping pairs."""
    word_lists = [
        [w.decode().lower() for w in (text or "").encode().split()] for _, text in rows
    ]
    shingle_sets = [
        {tuple(ws[n : n + 5]) for n in range(max(len(ws) - 4, 1))} - {()}
        for ws in word_lists
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[j]) - n)
            }
        )
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            expanded := component.union(*(neighbors[j] for j in component))
        ) != component:
            component = expanded
        ids = {rows[j][0] for j in component} - {None}
        result[doc_id, min(ids, default=None), len(component), len(neighbors[i])] += 1
    return result


def make_edge_case_rows():
    base_text = generate_text(1, 120)
    long_text_words = generate_text(2, 400).split()
    texts = [mutate_text(base_text, seed, seed % 5) for seed in range(90)]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [" ".join(generate_text(3, 54).split()[:size]) for size in (54, 44, 43)]
    texts += [
        generate_text(4, 30) + " " + generate_text(seed, 12) for seed in range(10, 50)
    ]
    texts += [
        "two words",
        "Two\nWORDS",
        "two words more",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    bad_id_rows = [
        (None, base_text),
        (None, generate_text(5, 30)),
        (None, generate_text(5, 30)),
        (7, generate_text(6, 30)),
    ]
    return [*enumerate(texts), *bad_id_rows, *[(900, generate_text(7, 30))] * 3]


def test_finds_all_similar_pairs_with_small_slices(strained):
    rows = make_edge_case_rows()
    join = JaccardJoin(slice_texts=16, slice_shingles=1500)
    assert Counter(
        map(tuple, join.classes(table(strained, rows)).collect())
    ) == brute_force_similarity_classes(rows)


def test_job_matches_brute_force(spark, data_dir, documents):
    actual = queries.near_duplicate_classes(spark, data_dir).collect()
    rows = [(doc_id, row["text"]) for doc_id, row in documents.items()]
    assert Counter(map(tuple, actual)) == brute_force_similarity_classes(rows)


def test_deduplicate_keeps_one_row_per_class(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        table(spark, rows), "key", "node", "class_id", "leads", "_salt", "_place"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    expected_counts = Counter()
    for (_, class_id, size, _), count in brute_force_similarity_classes(rows).items():
        expected_counts[class_id] += count / size
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and {row[2:] for row in actual} == {
        ("mine",) * 6
    }
    assert Counter(row.doc_id for row in actual) == pytest.approx(expected_counts)
    assert {row[:2] for row in actual} <= set(rows)


def test_empty_input(spark):
    assert JaccardJoin().classes(create_docs(spark, [])).collect() == []


def test_posterior_matches_normalized_likelihood_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches, posterior in enumerate(compute_threshold_posteriors(0.8, 25)):
        likelihood = grid**matches * (1 - grid) ** (25 - matches)
        assert posterior == pytest.approx(
            likelihood[grid > 0.8].sum() / likelihood.sum(), rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    pruning_filter = BayesianFilter.for_threshold(0.8, 1e-6)
    baseline_filter = BayesianFilter(pruning_filter.multipliers, [])

    def count_candidates(pair_filter, prefix_length):
        word_lists = (generate_text(seed, 104).split() for seed in range(200))
        texts = [
            " ".join(variant)
            for words in word_lists
            for variant in (words, words[:prefix_length])
        ]
        signatures = [
            pair_filter.signature(hashes)
            for hashes in hash_shingles(pa.array(texts), 5)
        ]
        return len(pair_filter.survivors(signatures, np.eye(400, k=1, dtype=bool))[0])

    assert count_candidates(pruning_filter, 84) == 200
    assert (
        count_candidates(pruning_filter, 49) == 0
        and count_candidates(baseline_filter, 49) > 50
    )
