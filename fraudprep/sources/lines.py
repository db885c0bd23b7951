"""Line and row numbering for files that are read in parallel.

A lines DataFrame has ``file_path``, ``line_text``, and either a 1-based ``line_no`` or the position
columns from :func:`scan_lines`. Converting positions to line numbers requires a checkpoint, so
defer it until the lines have been parsed and need checkpointing anyway.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, monotonically_increasing_id

from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.joins import join_lookup
from fraudprep.operators.key_windows import KeyWindow, total, with_key_windows


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as lines, with position columns but no line numbers yet."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return _with_file_positions(lines_df).withColumnRenamed("value", "line_text")


def get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``line_text`` for the first line of each file."""
    if "line_no" in lines_df.columns:
        return lines_df.filter("line_no = 1").select("file_path", "line_text")
    first_blocks = lines_df.filter("_block_start = 0").groupBy("file_path")
    return first_blocks.agg(min_by("line_text", "_read_no").alias("line_text"))


def with_line_numbers(lines_df: DataFrame, force_checkpoint: bool = False) -> DataFrame:
    """Add ``line_no`` if missing, checkpointing in that case or if ``force_checkpoint`` is set.

    The input must have a row for every line.
    """
    if "line_no" in lines_df.columns:
        return checkpoint(lines_df) if force_checkpoint else lines_df
    return _positions_to_row_numbers(lines_df, "line_no", restart_per_file=True)


def with_row_numbers(
    scan_df: DataFrame, output_col: str, restart_per_file: bool
) -> DataFrame:
    """Add ``file_path`` and a 1-based row number to an untransformed file scan."""
    return _positions_to_row_numbers(
        _with_file_positions(scan_df), output_col, restart_per_file
    )


def _with_file_positions(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(
        "*",
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("_block_start"),
        monotonically_increasing_id().alias("_read_no"),
    )


def _positions_to_row_numbers(
    df: DataFrame, output_col: str, restart_per_file: bool
) -> DataFrame:
    """Replace the position columns with a row number.

    A task reads each file block in order, so only one offset per block is needed and the rows are
    not shuffled. They are checkpointed because a second scan may split the files differently.
    """
    block_keys = ["file_path", "_block_start"]
    checkpointed_df = checkpoint(df)
    blocks_df = (
        checkpointed_df.groupBy(*block_keys)
        .agg(count("*").alias("rows"), F.min("_read_no").alias("first_read_no"))
        .withColumn("sequence", col("file_path") if restart_per_file else lit(""))
    )
    offsets_df = with_key_windows(
        blocks_df,
        block_keys,
        KeyWindow("sequence", before={"earlier_rows": total("rows")}),
    ).select(
        *block_keys, (col("earlier_rows") + 1 - col("first_read_no")).alias("_offset")
    )
    return (
        join_lookup(checkpointed_df, offsets_df, block_keys, "inner")
        .withColumn(output_col, col("_read_no") + col("_offset"))
        .drop("_block_start", "_read_no", "_offset")
    )
