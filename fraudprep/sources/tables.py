"""Readers for the raw input tables, and a helper to build small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudprep import schemas
from fraudprep.settings import BATCH_BYTES
from fraudprep.sources.folders import require_path

TABLE_COLUMNS = {
    "shop_purchases": schemas.RAW_PURCHASES,
    "card_payments": schemas.RAW_CARDS,
    "ip_ranges": schemas.RAW_RANGES,
    "ip_ranges_next": schemas.RAW_RANGES,
    "purchase_feed": schemas.RAW_FEED,
    "export_lines": schemas.TEXT_LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``, a file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    require_path(spark, path)
    df = spark.read.parquet(path)
    schemas.require_columns(df, TABLE_COLUMNS[name], name)
    return df.select(*TABLE_COLUMNS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream with the declared schema."""
    require_path(spark, f"{data_dir}/{name}.parquet")
    schema = schemas.to_ddl(TABLE_COLUMNS[name])
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BATCH_BYTES.read(spark)
    )
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(1)
