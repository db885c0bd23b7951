"""Approximate membership tests against a set of any size, without shuffling the tested rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, shiftrightunsigned

from fraudprep.operators.checkpoints import checkpoint
from fraudprep.settings import BROADCAST_BYTES

# In-memory size of one row: a word index and its 64-bit word.
WORD_BYTES = 24

# Each of the three lowest 6-bit groups of the hash selects one bit in the word.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter over 64-bit hashes, stored as a table that is always small enough to broadcast.

    It has no false negatives. The false positive rate grows with the number of members.
    """

    words: DataFrame
    most_words: int

    @classmethod
    def of(cls, df: DataFrame, hash_expr: Column) -> "HashFilter":
        max_words = max(BROADCAST_BYTES.read(df.sparkSession) // WORD_BYTES, 1)
        hashed_df = _with_hash_and_word_index(df, hash_expr, max_words)
        words_df = hashed_df.groupBy("_word").agg(
            expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
        )
        return cls(checkpoint(words_df), max_words)

    def mark(self, df: DataFrame, hash_expr: Column, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true for every member and identical for equal hashes."""
        might_contain = expr(f"({_BIT_MASK_SQL}) & ~coalesce(_bits, 0L) = 0")
        return (
            _with_hash_and_word_index(df, hash_expr, self.most_words)
            .join(broadcast(self.words), "_word", "left")
            .withColumn(flag_col, might_contain)
            .drop("_hash", "_word", "_bits")
        )


def _with_hash_and_word_index(
    df: DataFrame, hash_expr: Column, max_words: int
) -> DataFrame:
    word_index = shiftrightunsigned("_hash", 18) % max_words
    return df.withColumn("_hash", hash_expr).withColumn("_word", word_index)
