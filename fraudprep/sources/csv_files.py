"""Read and write well-formed CSV with Spark, using options that let values round-trip.

By default Spark trims strings on write, escapes with backslashes, truncates timestamps to
milliseconds and splits records at quoted newlines. With these options, only empty strings fail to
round-trip: they are read back as null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudprep.schemas import to_ddl

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Files with multiline records are not splittable, so limit their size.
ROWS_PER_FILE = 1_000_000

_QUOTED_TEXT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV with headers to a new directory; ``rows_per_file=0`` writes a file per partition."""
    write_options = {
        "timestampNTZFormat": TIME_PATTERN,
        "maxRecordsPerFile": rows_per_file,
    }
    df.write.options(**CSV_OPTIONS, **write_options).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names, assuming that all files have the same header."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quoted field, scanning the files in parallel."""
    has_unclosed_quote = col("value").contains('"') & col("value").rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    return spark.read.text(path).filter(has_unclosed_quote).count() > 0


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    multiline: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files whose header matches ``columns`` exactly; any other header is an error.

    With ``multiline``, each file is read by one task. Otherwise large files are split across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS, **options)
    return reader.csv(
        path, schema=to_ddl(columns), multiLine=multiline, enforceSchema=False
    )
