import os
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fraudprep.llm import queries
from fraudprep.llm.repetition import RepetitionRules
from fraudprep.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    generate_text,
    saved,
    table,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffixes = [[], *(symbols[start:] for start in expected_order)]
    expected_lcp = [
        len(os.path.commonprefix(suffixes[n : n + 2]))
        for n in range(len(expected_order))
    ]
    array = np.array(symbols, np.int64)
    assert build_suffix_array(array).tolist() == expected_order
    assert build_lcp_array(array, build_suffix_array(array)).tolist() == expected_lcp


def covered(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len(
        {start + offset for start in repeat_starts for offset in range(ngram_size)}
    )


def test_repetition_metrics_match_brute_force(spark, tmp_path, documents):
    texts = [*EDGE_CASE_TEXTS, "a b", "c a b c", "a #\n \n \na #\na # \n<|>", "a a a a"]
    texts += [row["text"] for row in documents.values()]
    input_dir = saved(spark, tmp_path, "documents", enumerate(texts))
    for text, row in zip(
        texts,
        collect_sorted(queries.repetition_verdicts(spark, input_dir)),
        strict=True,
    ):
        text = text or ""
        words = WORD_PATTERN.findall(text)
        lines = list(filter(WORD_PATTERN.search, text.split("\n")))
        assert row[1:7] == (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            covered(words, 3),
            len(words) < 50 or 2 * covered(words, 3) > len(words),
        )
        assert row.n_passage_words == covered(words, 10)
        assert not (row.base_failed and row.kept)


def test_threshold_boundaries(spark):
    def make_text_with_repeat(repeat_words, total_words):
        return " ".join(
            [
                generate_text(1, repeat_words),
                generate_text(2, total_words - 2 * repeat_words),
                generate_text(1, repeat_words),
            ]
        )

    cases = {
        make_text_with_repeat(0, 49): (0, True, False),
        make_text_with_repeat(0, 50): (0, False, True),
        make_text_with_repeat(45, 200): (45, False, True),
        make_text_with_repeat(46, 200): (46, False, False),
        make_text_with_repeat(50, 200): (50, False, False),
        make_text_with_repeat(51, 200): (51, True, False),
        make_text_with_repeat(100, 500): (100, False, True),
        make_text_with_repeat(101, 500): (101, False, False),
    }
    rows = collect_sorted(
        RepetitionRules().judge(
            with_conflicting_columns(create_docs(spark, cases), "kept")
        )
    )
    assert [(row.longest_repeat, row.base_failed, row.kept) for row in rows] == [
        *cases.values()
    ]


def test_filter_evaluates_duplicates_independently_and_preserves_columns(spark):
    valid_row = (None, generate_text(3, 80))
    docs = with_conflicting_columns(
        table(spark, [valid_row, valid_row, (1, None)]).coalesce(1), "kept", "n_words"
    )
    assert (
        RepetitionRules().filter(docs).collect() == [(*valid_row, "mine", "mine")] * 2
    )
    assert RepetitionRules().judge(create_docs(spark, [])).collect() == []
