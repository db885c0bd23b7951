import hashlib
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudprep.errors import InputError
from fraudprep.llm import queries
from fraudprep.llm.piece_model import parse_sentencepiece_model
from fraudprep.llm.sentence_pieces import (
    BacktrackingEncoder,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from fraudprep.llm.tokenizing import (
    WORD_BATCH_SIZE,
    read_tokenizer_file,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    saved,
    table,
    with_conflicting_columns,
)

MODEL_PATH = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
CODEC = PieceCodec(parse_sentencepiece_model(read_tokenizer_file(MODEL_PATH)))

pieces = st.integers(259, 31999).map(REFERENCE_TOKENIZER.id_to_piece)
space_runs = st.integers(1, 70).map(" ".__mul__)


@given(
    st.lists(
        st.lists(pieces | space_runs | st.text(max_size=3)).map("".join), min_size=1
    )
)
@settings(max_examples=300, deadline=None)
def test_encode_matches_reference_tokenizer(texts):
    assert CODEC.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, num_threads=1
    )


@given(
    st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 35, 229, 153, 132, 28705]))
)
@settings(max_examples=300, deadline=None)
def test_decode_matches_reference_tokenizer(ids):
    assert CODEC.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        REFERENCE_TOKENIZER.decode(ids) or ""
    ]


@pytest.mark.parametrize(
    "words", [WORD_BATCH_SIZE - 1, WORD_BATCH_SIZE, 2 * WORD_BATCH_SIZE + 1]
)
def test_batch_boundaries_do_not_change_token_ids(words):
    texts = [" ".join(["é"] * words), "", "a"]
    assert CODEC.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, num_threads=1
    )


def test_peak_memory_is_bounded_by_input_size():
    text = pa.array(["some words of a long text " * 200_000])
    tracemalloc.start()
    try:
        CODEC.encode(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * text.nbytes


def test_encoder_backtracks_from_longest_match():
    assert BacktrackingEncoder({"bc": -1, "ab": -2}).split("abc") == ["a", "bc"]
    assert BacktrackingEncoder({"ab": -1, "abcd": -2}).split("abcd") == ["ab", "c", "d"]


def test_round_trip_job_matches_reference_tokenizer(spark, tmp_path, documents):
    texts = EDGE_CASE_TEXTS + [row["text"] for row in documents.values()]
    input_dir = saved(spark, tmp_path, "documents", enumerate(texts))
    for text, row in zip(
        texts, collect_sorted(queries.piece_round_trip(spark, input_dir)), strict=True
    ):
        ids = REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
        expected = " ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in expected)
        assert row[1:] == (len(ids), *digests)


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, "a"), (None, "a")]), "ids", "decoded", "other"
    )
    rows = decode_pieces(
        encode_pieces(docs, MODEL_PATH, add_end=False), MODEL_PATH
    ).collect()
    assert rows == [(None, "a", "mine", REFERENCE_TOKENIZER.encode("a"), "a")] * 2
    null_ids_df = spark.createDataFrame([(None,), ([None, 264],)], "ids array<long>")
    assert [
        row.decoded for row in decode_pieces(null_ids_df, MODEL_PATH).collect()
    ] == ["", "a"]
    assert encode_pieces(create_docs(spark, []), MODEL_PATH).collect() == []


def test_rejects_non_bpe_model():
    unigram_trainer_spec = b"\x12\x02\x18\x01"
    with pytest.raises(InputError, match="merge"):
        parse_sentencepiece_model(
            read_tokenizer_file(MODEL_PATH) + unigram_trainer_spec
        )
