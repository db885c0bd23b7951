"""Helpers for adding columns, unpivoting and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from fraudprep.functions.values import to_double_array


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores until it is unused in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns sequentially, for expensive expressions used in a later filter or join.

    Predicate pushdown would inline them into the filter and evaluate them twice. Spark cannot push
    a filter below the single-row generators used here. Each generator also starts a new method in
    the generated code, and the JVM compiles several small methods much sooner than one large one.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_source_name(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def unpivot_numeric(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null value: ``id_cols``, ``position`` in ``value_cols``, ``value``.

    Grouping by position is cheaper than by name; :func:`get_name_at_position` restores the name.
    """
    values = posexplode(to_double_array(value_cols)).alias("position", "value")
    return df.select(*id_cols, values).filter(col("value").isNotNull())


def get_name_at_position(names: Sequence[str], position: Column | str) -> Column:
    """Return the name at a zero-based position."""
    return get(lit(list(names)), position)


def unpivot_as_strings(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``value_cols`` into name/value rows, casting values to strings and keeping nulls."""
    entries = (
        struct(lit(column).alias(name_col), col(column).cast("string").alias(value_col))
        for column in value_cols
    )
    return df.select(*id_cols, inline(array(*entries)))
