"""Helpers for small synthetic corpora, and edge-case texts that every operator must handle."""

import random

from pyspark.sql.functions import lit

from fraudprep.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00nul \x1c\x85   odd spaces",
    "İSTANBUL Straße ΟΔΟΣ é ́ ǅ K",
    "😀𝓧 日本語のテキスト �",
    "▁under ▁▁score <s> </s> <0x41> <|endoftext|> it's",
    "a" * 70_000,
    "ab " * 30_000,
]


def generate_text(seed, num_words):
    """Generate random words with occasional line breaks. Different seeds share no long phrases."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    words = (
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.05 else " ") for word in words
    ).strip()


def table(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def create_docs(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(docs, *column_names):
    """Add columns set to the literal ``mine``, for testing column name collisions."""
    return docs.withColumns(dict.fromkeys(column_names, lit("mine")))


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def saved(spark, data_dir, table_name, rows, schema="doc_id long, text string"):
    """Write the rows as a Parquet table under ``data_dir`` and return the directory path."""
    create_small_df(spark, rows, schema).repartition(2).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return str(data_dir)
