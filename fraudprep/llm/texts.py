"""Helpers for running Python UDFs over text in bounded slices and viewing those as NumPy arrays."""

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    md5,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# Maximum bytes and rows per slice. A text over the byte limit gets a slice of its own.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 2048


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_hash(text: Column) -> Column:
    """Return a 128-bit content hash. Unlike a document id, it is never missing or ambiguous."""
    return unhex(md5(text))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the struct's fields as top-level columns, dropping existing ones of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace non-null values of ``text`` and update the ``n_chars`` column if present."""
    docs = docs.withColumn("text", when(col("text").isNotNull(), text))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def per_slice(
    func: Callable[..., Sequence], schema_ddl: str, *inputs: Column
) -> Column:
    """Apply ``func`` to slices of the inputs as an Arrow UDF and return a struct column.

    ``func`` takes Arrow arrays and returns one sequence per field of ``schema_ddl``. The first
    input must hold non-null strings or lists; their lengths determine the slice boundaries.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(get_lengths(columns[0])):
                results = func(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(*pair)
                    for pair in zip(results, (f.type for f in arrow_fields))
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or Spark would inline the UDF into filters and evaluate it twice.
    return arrow_udf(apply_to_slices, schema).asNondeterministic()(*inputs)


def apply_per_row(
    func: Callable[..., tuple], schema_ddl: str, *inputs: Column
) -> Column:
    """Like :func:`per_slice`, but ``func`` maps one row's values to a tuple of output fields."""

    def apply_to_rows(*columns: pa.Array) -> Sequence:
        return list(zip(*map(func, *(column.to_pylist() for column in columns))))

    return per_slice(apply_to_rows, schema_ddl, *inputs)


class WorkerSingleton(Generic[Built]):
    """An object lazily built from plain data once per Python worker and cached across tasks.

    The data is broadcast, so the caller is responsible for checking its size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Built], source: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            # A reused worker may retain large objects from earlier jobs through reference cycles.
            gc.collect()
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).to_numpy()


def slices(lengths: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with a total length up to ``max_size``, or one oversized row."""
    offsets = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
    start = 0
    while start < len(lengths):
        max_stop = np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        stop = int(np.clip(max_stop, start + 1, start + SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with the index of each one's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists)
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.dictionary_encode().filter(is_word),
        text_indices.filter(is_word).to_numpy(),
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
