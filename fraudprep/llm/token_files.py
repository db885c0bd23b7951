"""Store a tokenized corpus as bit-packed files, sorted by document id.

Each task attempt writes uniquely named files. A Parquet manifest committed by Spark lists the
valid files, so a failed or retried task cannot corrupt the output.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    spark_partition_id,
    xxhash64,
)

from fraudprep.llm.packed_ids import PackedReader, PackedWriter, bits_per_id
from fraudprep.llm.texts import WorkerSingleton, get_lengths, slices, sanitized_text
from fraudprep.llm.tokenizing import (
    Encoder,
    JsonEncoder,
    read_tokenizer_file,
    append_end_id,
)
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.key_windows import total, with_running_aggregates
from fraudprep.settings import SHUFFLE_PARTITIONS
from fraudprep.sources.folders import qualify_path
from fraudprep.sources.versions import VersionedFolder

MAX_DOCUMENTS_PER_FILE = 1 << 21

_MANIFEST_SCHEMA = (
    "number int, file string, first_doc_id long, last_doc_id long, n_tokens long"
)


class TokenFiles(VersionedFolder):
    """Token files under ``root``, on any file system accessible to both Spark and PyArrow."""

    def replace(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int | None,
        encoder: Callable[[bytes], Encoder] = JsonEncoder,
        ids_per_file: int = 1 << 27,
    ) -> "TokenFiles":
        """Tokenize each ``text``, append ``end_id``, and write the token ids sorted by ``doc_id``.

        ``encoder`` builds the tokenizer from the tokenizer file's contents. A null or empty text
        yields only the end id. Null document ids sort last, and rows with duplicate ids are all
        kept, ordered by text hash. A document never spans two files. Empty input produces an
        empty manifest.
        """
        shared_encoder = WorkerSingleton(
            self.spark, encoder, read_tokenizer_file(tokenizer_path)
        )
        df = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        # The input partition id only acts as a salt to spread rows with identical id and text.
        df = df.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        sort_keys = asc_nulls_last("doc_id"), "tie", "origin"
        sorted_df = df.repartitionByRange(
            SHUFFLE_PARTITIONS.read(self.spark), *sort_keys
        )
        sorted_df = sorted_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
        with self.new_version() as path:
            write_partition = _make_file_writer(
                qualify_path(self.spark, path), shared_encoder, end_id, ids_per_file
            )
            files_df = sorted_df.mapInArrow(
                write_partition, _MANIFEST_SCHEMA
            ).withColumn("task", spark_partition_id())
            manifest_df = with_running_aggregates(
                checkpoint(files_df), ["task", "number"], start=total("n_tokens")
            )
            manifest_df.drop("task", "number").write.parquet(f"{path}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its document id range, ``n_tokens`` and ``start`` token offset."""
        path = qualify_path(self.spark, self.current())
        manifest_df = self.spark.read.parquet(f"{path}/manifest")
        return manifest_df.withColumn("file", concat(lit(f"{path}/"), "file"))

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

        ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
        uint32 values that can be read with ``numpy.frombuffer``.
        """
        files_df = self.manifest().select("file", "start")
        repartitioned_df = files_df.repartition(SHUFFLE_PARTITIONS.read(self.spark))
        return repartitioned_df.mapInArrow(
            _read_files, "doc_id long, start long, n_tokens long, ids binary"
        )


def open_file(uri: str) -> pa.NativeFile:
    """Open a ``file`` listed in the manifest for use with :class:`PackedReader`."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and PyArrow use different URI schemes for S3, and Hadoop leaves local paths unescaped.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri).removeprefix("file:"))


def _make_file_writer(
    output_dir: str,
    encoder: WorkerSingleton[Encoder],
    end_id: int | None,
    ids_per_file: int,
):
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_bytes = min(ids_per_file, 1 << 21)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(get_lengths(batch["text"]), max_bytes)
        )
        for file_index, first_chunk in enumerate(chunks):
            file_system, path = _resolve_filesystem(output_dir)
            file_system.create_dir(path)
            file_name = f"{uuid.uuid4().hex}.ids"
            bit_width = bits_per_id(
                max(encoder.get().vocabulary_size, 1 + (end_id or 0))
            )
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                writer = PackedWriter(stream, bit_width)
                for chunk in chain([first_chunk], chunks):
                    ids = encoder.get().encode(chunk["text"])
                    writer.add(chunk["doc_id"], append_end_id(ids, end_id))
                    doc_limit_reached = writer.n_documents >= MAX_DOCUMENTS_PER_FILE
                    if doc_limit_reached or writer.n_ids >= ids_per_file:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "number": pa.array([file_index], pa.int32()),
                    "file": [file_name],
                    "first_doc_id": first_chunk["doc_id"][:1],
                    "last_doc_id": chunk["doc_id"][-1:],
                    "n_tokens": [writer.n_ids],
                }
            )

    return write_partition


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["file"]) as file:
            reader = PackedReader(file)
            token_counts = np.diff(reader.bounds)
            for row_slice in slices(token_counts):
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[row_slice],
                        "start": entry["start"] + reader.bounds[row_slice],
                        "n_tokens": token_counts[row_slice],
                        "ids": [
                            ids.astype("<u4").tobytes()
                            for ids in reader.documents(row_slice)
                        ],
                    }
                )
