import sentencepiece

import corpus_pipeline
from fraudprep.llm.queries import SENTENCEPIECE_MODEL_FILE
from fraudprep.llm.texts import SLICE_ROWS
from fraudprep.llm.tokenizing import resolve_tokenizer_path
from fraudprep.sources.saved import ParquetTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    generate_text,
    saved,
)

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, kept string, ids string"
)
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The password is a dummy value.
    texts = [
        generate_text(0, 200),
        generate_text(0, 200) + " more",
        f"{generate_text(1, 80)} {generate_text(2, 12)}",
    ]
    texts += [
        f"{generate_text(3, 80)} password=not-a-real-one end",
        generate_text(4, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, None, "mine", "mine") for doc_id, text in enumerate(texts)
    ]
    saved(
        spark,
        tmp_path,
        "benchmark",
        [(1, generate_text(2, 12)), (None, None)],
        BENCHMARK_SCHEMA,
    )
    data_dir = saved(spark, tmp_path, "documents", rows + rows[4:5], DOCUMENTS_SCHEMA)

    result = collect_sorted(corpus_pipeline.run(spark, data_dir, f"{data_dir}/out"))

    stage_tables = [
        ParquetTable(spark, f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    stage_outputs = [
        collect_sorted(stage_table.read()) for stage_table in stage_tables[:-1]
    ]
    doc_ids = [[row.doc_id for row in rows] for rows in stage_outputs]
    assert doc_ids == [[0, 1, 2, 3, 4, 4], [0, 2, 3, 4], [0, 3, 4], [0, 3, 4]]
    assert {
        (len(row), row.kept, row.ids) for rows in stage_outputs for row in rows
    } == {(6, "mine", "mine")}
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    expected = texts[0], f"{generate_text(3, 80)} [REDACTED] end", texts[4]
    assert [row.ids for row in result] == [
        tokenizer.encode(text, add_eos=True) for text in expected
    ]


def test_empty_input(spark, tmp_path):
    saved(spark, tmp_path, "benchmark", [], BENCHMARK_SCHEMA)
    data_dir = saved(spark, tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_redaction_preserves_text_when_batch_spans_multiple_slices(spark):
    # The passwords are dummy values.
    prefixes = [f"{'é😀' * (n % 7)} {n}" for n in range(2 * SLICE_ROWS + 50)]
    docs = create_docs(
        spark, [f"{prefix} password=not-a-real-one" for prefix in prefixes]
    ).coalesce(1)
    redacted = collect_sorted(corpus_pipeline.redact(spark, docs, ""))
    assert [row.text for row in redacted] == [
        f"{prefix} [REDACTED]" for prefix in prefixes
    ]
