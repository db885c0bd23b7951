import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudprep.llm import queries
from fraudprep.llm.packed_ids import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    bits_per_id,
    pack,
    unpack,
)
from fraudprep.llm.token_files import TokenFiles, open_file
from fraudprep.llm.tokenizing import (
    JsonEncoder,
    read_tokenizer_file,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    generate_text,
    saved,
    table,
    with_conflicting_columns,
)

WORD_TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_PATH)
CACHING_ENCODER = JsonEncoder(
    read_tokenizer_file(WORD_TOKENIZER_PATH), splits_words=True
)


@given(
    st.lists(
        st.text() | st.text("aZé.,' \n~\u0301s9") | st.text("ab", min_size=20),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert CACHING_ENCODER.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 31, 32])
@pytest.mark.parametrize("count", [0, 1, 8, 101])
def test_pack_uses_exact_bit_width_and_round_trips(width, count):
    ids = np.random.default_rng(width).integers(0, 1 << width, count)
    packed = pack(ids, width)
    assert len(packed) == -(-count // 8) * width
    expected = sum(int(token_id) << (i * width) for i, token_id in enumerate(ids))
    assert int.from_bytes(packed, "little") == expected
    assert unpack(packed, width)[:count].tolist() == ids.tolist()


def test_computes_bit_width_and_rejects_overflowing_ids():
    assert [
        bits_per_id(vocab_size) for vocab_size in (1, 2, 32_768, 32_769, 49_408)
    ] == [1, 1, 15, 16, 16]
    with pytest.raises(ValueError, match="fit"):
        pack(np.array([8]), 3)


def test_reader_supports_range_reads_and_rejects_truncated_file():
    ids = np.arange(3 * BLOCK_IDS) % 2039
    stream = pa.BufferOutputStream()
    writer = PackedWriter(stream, 11)
    writer.add(pa.array([5, None]), pa.array([ids[:7], ids[7:]]))
    writer.finish()
    content = stream.getvalue()
    reader = PackedReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [5, None]
    for start, stop in (
        (0, 0),
        (3, 9),
        (BLOCK_IDS - 1, 2 * BLOCK_IDS + 1),
        (len(ids), len(ids)),
    ):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="finished"):
        PackedReader(pa.BufferReader(content[:-1]))


def test_token_index_job_matches_reference_tokenizer(spark, tmp_path, documents):
    texts = EDGE_CASE_TEXTS + [row["text"] for row in documents.values()]
    input_dir = saved(spark, tmp_path, "documents", enumerate(texts))
    offset = 0
    for text, row in zip(
        texts, collect_sorted(queries.packed_token_index(spark, input_dir)), strict=True
    ):
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        assert row[1:] == (offset, len(ids), zlib.crc32(ids))
        offset += len(ids)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(60, -5, -1)]
    rows += [(None, "last"), (70, None), (71, "twice"), (71, "twice")]
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    token_files = TokenFiles(spark, str(tmp_path / "a b"))
    token_files.replace(
        with_conflicting_columns(table(spark, rows), "tie", "ids"),
        tokenizer_path,
        50256,
        ids_per_file=200,
    )
    Path(token_files.current(), "left-by-a-lost-task.ids").write_bytes(b"partial")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    decoded_rows = []
    for row in sorted(token_files.read().collect(), key=lambda row: row.start):
        assert row.start == offset
        offset += row.n_tokens
        decoded_rows.append(
            (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4")) or None)
        )
    assert decoded_rows == sorted(rows, key=lambda row: (row[0] is None, row[0]))

    manifest = token_files.manifest().collect()
    assert len(manifest) > 8
    with open_file(manifest[0].file) as file:
        assert PackedReader(file).doc_ids[0].as_py() == manifest[0].first_doc_id
    assert (
        token_files.replace(create_docs(spark, []), tokenizer_path, None)
        .read()
        .collect()
        == []
    )
