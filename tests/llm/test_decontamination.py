import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fraudprep.llm import queries
from fraudprep.llm.decontamination import Benchmark
from fraudprep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(1, 25).split()
ITEMS = [
    (10, " ".join(QUESTION), "Forty-two É"),
    (9, " ".join(QUESTION[5:16]), None),
    (9, "?!", ""),
    (None, "nameless item", None),
    (3, "ab " * 12, None),
]
TEXTS = [
    "😀 Said: "
    + " -\n".join(word.title() if word.isascii() else word for word in QUESTION[3:18]),
    " ".join(QUESTION[:9]),
    "x" + " ".join(QUESTION[:10]),
    " ".join([*QUESTION[:10], "gap", *QUESTION[15:], "forty_TWO É"]),
    "forty two é, a Nameless... item",
    *EDGE_CASE_TEXTS,
]


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(texts, items):
    """Yield the word count, matched words and matching benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, *fields in items:
        for words in filter(None, map(words_of, fields)):
            for start in range(max(len(words) - 9, 1)):
                ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = (
            range(n, n + size)
            for size in ngram_sizes
            for n in range(len(words) - size + 1)
        )
        ids_by_span = {
            span: ngram_index.get(tuple(words[span.start : span.stop]))
            for span in spans
        }
        matched_positions = sorted(
            {pos for span, ids in ids_by_span.items() if ids for pos in span}
        )
        item_ids = set().union(*filter(None, ids_by_span.values())) - {None}
        yield len(words), [words[pos] for pos in matched_positions], sorted(
            map(str, item_ids)
        )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 500])
def test_scan_reports_matches_with_offsets_in_original_text(spark, automaton_bytes):
    items = create_small_df(spark, ITEMS * 2, SCHEMA)
    benchmark = Benchmark(
        items, ("question", "answer"), automaton_bytes=automaton_bytes
    )
    rows = collect_sorted(
        benchmark.scan(with_conflicting_columns(create_docs(spark, TEXTS), "n_hit"))
    )
    for row, (n_words, matched_words, item_ids) in zip(
        rows, brute_force_contamination(TEXTS, ITEMS), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_words),
            item_ids,
        )
        assert row.contaminated == bool(matched_words)
        assert [
            word
            for start, end in row.hit_spans
            for word in words_of(row.text[start:end])
        ] == matched_words
    assert rows[0].hit_spans == [(8, len(TEXTS[0]))] and rows[0].item_ids == ["10", "9"]


def test_job_matches_brute_force(spark, data_dir, documents):
    items = [
        row.values()
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    rows = collect_sorted(queries.benchmark_overlap(spark, data_dir))
    expected = brute_force_contamination(
        [documents[doc_id]["text"] for doc_id in sorted(documents)], items
    )
    for row, (n_words, matched_words, item_ids) in zip(rows, expected, strict=True):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:6] == (
            n_words,
            len(matched_words),
            len(item_ids),
            digest,
            bool(matched_words),
        )
    assert any(row.contaminated for row in rows)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [(1, "nameless item"), (None, None), (None, None)]
    docs = with_conflicting_columns(table(spark, rows), "contaminated")
    benchmark = Benchmark(create_small_df(spark, ITEMS, SCHEMA), ("question",))
    assert benchmark.drop_contaminated(docs).collect() == [(None, None, "mine")] * 2
    assert benchmark.scan(create_docs(spark, [])).collect() == []
    empty_benchmark = Benchmark(create_small_df(spark, [], SCHEMA), ("question",))
    assert empty_benchmark.drop_contaminated(docs).count() == 3
