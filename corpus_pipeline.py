"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage processes the full output of the previous one. Stage outputs are written to Parquet and
read back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fraudprep.llm.jaccard_join import JaccardJoin
from fraudprep.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    read_benchmark,
    read_documents,
)
from fraudprep.llm.repetition import RepetitionRules
from fraudprep.llm.secret_scan import redact_secrets
from fraudprep.llm.sentence_pieces import encode_pieces
from fraudprep.llm.tokenizing import resolve_tokenizer_path
from fraudprep.session import new_shared_path
from fraudprep.sources.saved import ParquetTable


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return RepetitionRules().filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table."""
    return read_benchmark(spark, sf_dir).drop_contaminated(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all documents."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the SentencePiece ``ids``, which end with the EOS id."""
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, saving each under its name in ``output_dir``.

    The first stage drops null and empty texts, and the second deduplicates rows. Nulls in other
    columns, and extra columns of any name, reach the last stage unchanged. An empty table produces
    an empty result. ``output_dir`` defaults to a new directory in the scratch space.
    """
    output_dir = output_dir or new_shared_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = ParquetTable(spark, f"{output_dir}/{name}").replace(
            stage(spark, docs, sf_dir)
        )
    return docs
