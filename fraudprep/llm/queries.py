"""Named text-processing queries, each taking a SparkSession and a directory of Parquet tables.

The queries return digests and counts, which are easy to compare across runs. Call the operators
directly to get the underlying texts, spans and files.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from fraudprep.llm.decontamination import Benchmark
from fraudprep.llm.jaccard_join import JaccardJoin
from fraudprep.llm.languages import LanguageModel
from fraudprep.llm.repeated_passages import (
    build_index_in_batches,
    remove_repeated_passages,
)
from fraudprep.llm.repetition import RepetitionRules
from fraudprep.llm.secret_scan import PATTERN_KINDS, scan_secrets
from fraudprep.llm.sentence_pieces import decode_pieces, encode_pieces
from fraudprep.llm.suffix_index import text_bytes
from fraudprep.llm.surrogates import Pseudonymizer
from fraudprep.llm.token_files import TokenFiles
from fraudprep.llm.tokenizing import JsonEncoder, resolve_tokenizer_path
from fraudprep.session import new_shared_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
DOCUMENT_END_ID = 1

SURROGATE_KEY_SETTING = "spark.fraudprep.surrogateSecret"
# This key is public, so use it only for demos and testing.
DEMO_SURROGATE_KEY = "trial"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    return Benchmark(spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of their decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    return decode_pieces(
        encode_pieces(read_documents(spark, data_dir), model_path), model_path
    ).select(
        "doc_id",
        _size_as_long("ids").alias("n_tokens"),
        _sha256_of_joined(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the match count for each regex-only detector."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return transform(secrets, lambda x: concat_ws(":", x.kind, x.start, x.end))

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _size_as_long(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _sha256_of_joined(format_spans(filter_by_kind(*PATTERN_KINDS)), ",").alias(
            "base_sha256"
        ),
        array_join(format_spans("secrets"), ",").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count (Jaccard threshold 0.8, 5-word shingles)."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and spans of each document's words covered by benchmark 10-grams."""
    return (
        read_benchmark(spark, data_dir)
        .scan(read_documents(spark, data_dir))
        .select(
            *("doc_id", "n_words", "n_hit"),
            _size_as_long("item_ids").alias("n_items"),
            _sha256_of_joined("item_ids", ",").alias("items_sha256"),
            *("contaminated", "hit_spans"),
        )
    )


def packed_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as bit-packed token ids, then read back each one's offset and checksum."""
    token_files = TokenFiles(spark, new_shared_path(spark, "tokens")).replace(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        DOCUMENT_END_ID,
        partial(JsonEncoder, splits_words=True),
    )
    return token_files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return (
        RepetitionRules()
        .judge(read_documents(spark, data_dir))
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            *("base_failed", "kept", "n_passage_words", "longest_repeat"),
        )
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every duplicated 200-byte substring."""
    docs = read_documents(spark, data_dir)
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeated_passages(docs, build_index_in_batches(docs)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        _size_as_long("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the session config."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()
    pseudonymized = Pseudonymizer(key).replace(read_documents(spark, data_dir))
    return pseudonymized.select(
        "doc_id", "text", _size_as_long("entities").alias("n_entities"), "entities"
    )


def _size_as_long(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _sha256_of_joined(array_col: Column | str, delimiter: str) -> Column:
    return sha2(array_join(array_col, delimiter), 256)
