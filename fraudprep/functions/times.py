"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

``timestampdiff`` and ``date_trunc`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    from_csv,
    hour,
    make_dt_interval,
    minute,
    trim,
    unix_date,
)

from fraudprep.functions.values import quoted

_ISO_TIMESTAMP_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?+ *+\z"
)


def parse_timestamp(col_name: str, pattern: str | None = None) -> Column:
    """Parse a string column as a timestamp, returning null for malformed or invalid dates.

    Without a Spark datetime ``pattern``, the format must be ``YYYY-MM-DD hh:mm:ss``, optionally
    with a ``T`` separator and up to six fractional digits. Surrounding spaces are ignored.
    """
    col_sql = quoted(col_name)
    if pattern:
        # from_csv is the only built-in that parses a pattern without a time zone or raising errors.
        options = {"timestampNTZFormat": pattern, "sep": "\u001f"}
        return from_csv(trim(col_sql), "time timestamp_ntz", options)["time"]
    return expr(
        f"IF({col_sql} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({col_sql} AS timestamp_ntz), NULL)"
    )


def interval_sql(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal with microsecond precision."""
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def interval(duration: timedelta) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return expr(interval_sql(duration))


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the timestamp's chronological bucket index, for a ``width`` in whole minutes."""
    epoch_days = unix_date(timestamp.cast("date")).cast("bigint")
    epoch_minutes = epoch_days * 1440 + hour(timestamp) * 60 + minute(timestamp)
    return floor(epoch_minutes / (width // timedelta(minutes=1)))
