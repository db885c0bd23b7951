import hashlib
import random
import re
from collections import Counter

import pytest

from fraudprep.errors import InputError
from fraudprep.llm import queries
from fraudprep.llm.repeated_passages import (
    build_index_in_batches,
    remove_repeated_passages,
)
from fraudprep.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_remove_repeats(texts, window_size=200):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(t[n : n + window_size]) for n in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    for text, hashes in zip(texts, hashes_per_text):
        mask = bytearray(len(text))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], remaining


def assert_matches_brute_force(rows, window_size=200):
    expected = brute_force_remove_repeats([row.text for row in rows], window_size)
    assert [(row.removed, row.kept) for row in rows] == list(expected)


def test_edge_cases_with_and_without_skew_handling(spark):
    passage = generate_text(1, 70)
    ascii_text = generate_text(2, 90).replace("é", "e")
    texts = [
        f"{generate_text(n, n % 40)} {passage[n:]} {generate_text(n + 99, 9)}"
        for n in range(10, 60)
    ]
    texts += [
        f"1{ascii_text[:199]}1",
        f"2{ascii_text[:199]}2",
        f"3{ascii_text[200:400]}3",
        ascii_text[200:400],
    ]
    texts += [
        generate_text(3, 50) + "|" + generate_text(3, 50),
        "b" * 200,
        "c" * 201,
        "é" * 150 + "è",
        *EDGE_CASE_TEXTS,
    ]
    texts += [generate_text(4, 7000), generate_text(4, 7000)[32_000:34_000]]
    rows = [
        *enumerate(texts),
        (None, generate_text(5, 60)),
        (None, generate_text(5, 60)),
        (0, generate_text(6, 60)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "key", "text_ref", "kept", "positions"
    )
    index = build_index_in_batches(docs, batches=3, buckets=3)
    for skew_threshold in (20_000, 2):
        result = remove_repeated_passages(docs, index, crowd=skew_threshold).collect()
        assert len(result) == len(rows) and {row.key for row in result} == {"mine"}
        assert_matches_brute_force(result)


def test_index_compaction_merges_levels_of_equal_size(strained, tmp_path):
    texts = ["".join(random.Random(seed).choices("a\0", k=150)) for seed in range(100)]
    docs = create_docs(strained, texts)
    level_sizes = []
    for batch_id in range(5):
        index = SuffixIndex(strained, str(tmp_path), length=20, depth=9)
        index.add(docs.filter(f"doc_id % 5 = {batch_id}"))
        level_sizes.append(index.level_sizes())
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert len(index.superseded()) == 6 and strained.catalog.listTables() == []

    last_batch_rows = collect_sorted(
        remove_repeated_passages(docs, index, first_batch=4)
    )[4::5]
    assert [(row.removed, row.kept) for row in last_batch_rows] == list(
        brute_force_remove_repeats(texts, 20)
    )[4::5]
    assert any(row.removed and row.kept for row in last_batch_rows)
    with pytest.raises(InputError, match="length 20"):
        SuffixIndex(strained, str(tmp_path)).add(docs)


def test_job_matches_brute_force(spark, data_dir, documents):
    texts = [documents[doc_id]["text"] for doc_id in sorted(documents)]
    rows = collect_sorted(queries.repeated_passage_removal(spark, data_dir))
    for text, row, (spans, remaining) in zip(
        texts, rows, brute_force_remove_repeats(texts), strict=True
    ):
        num_bytes = len(text.encode())
        assert row[1:] == (
            num_bytes,
            num_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )


def test_empty_input(spark):
    docs = create_docs(spark, [])
    assert (
        remove_repeated_passages(
            docs, build_index_in_batches(docs, batches=3, buckets=1)
        ).collect()
        == []
    )
