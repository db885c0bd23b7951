"""Column helpers for missing values and labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(name: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # Spark orders NaN above infinity, so one comparison excludes all three.
    return expr(f"IF(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)")


def text_or_null(name: str) -> Column:
    """Replace empty strings with null."""
    return expr(f"IF({quoted(name)} = '', NULL, {quoted(name)})")


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "TRUE")


def is_in_numbers(expr_sql: str, numbers: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate, since ``isin`` is slow to build for thousands of values."""
    in_list = ", ".join(map(str, numbers))
    return expr(f"{expr_sql} IN ({in_list})" if in_list else "FALSE")


def to_binary_label(name: str) -> Column:
    """Truncate the value toward zero, returning null unless the result is 0 or 1."""
    double_sql = f"try_cast({quoted(name)} AS double)"
    return expr(
        f"IF({double_sql} > -1 AND {double_sql} < 2, try_cast({double_sql} AS int), NULL)"
    )


def to_double_array(names: Iterable[str]) -> Column:
    """Combine the columns into a single ``array<double>``."""
    return expr("array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")")
