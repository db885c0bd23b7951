"""Parsing, validation and deduplication of raw exports.

Each ``clean_*`` function has a ``rejected_*`` or ``get_rejected_*`` counterpart that returns exactly
the rows it rejects, with their raw values and the reason, so they can be quarantined and repaired.
Extra columns pass through.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from fraudprep.functions.addresses import ipv4_to_long, long_to_ipv4
from fraudprep.functions.csv_text import parse_value
from fraudprep.functions.times import parse_timestamp
from fraudprep.functions.values import (
    all_not_null,
    to_binary_label,
    finite_or_null,
    quoted,
    text_or_null,
)
from fraudprep.operators.dedup import deduplicate_by_key
from fraudprep.operators.joins import join_lookup
from fraudprep.operators.reshape import with_expensive_columns
from fraudprep.schemas import KEY, LABEL, RAW_PURCHASES, RAW_RANGES, require_columns

# Each of these parsed columns is null if and only if the purchase fails the corresponding check.
VALIDATED_COLUMNS = ("signup_time", "purchase_time", "ip_int", LABEL)


def parse_purchases(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Parse both timestamps and the label, and add ``ip_int``. Unparseable values become null.

    Empty strings and non-finite numbers also become null. Strings are not trimmed or case-folded.
    """
    require_columns(raw_df, RAW_PURCHASES, "the purchase export")
    parse_exprs = _parse_exprs(time_pattern)
    parse_exprs["ip_int"] = parse_exprs.pop("ip_address")
    return with_expensive_columns(_normalize_label_and_nulls(raw_df), parse_exprs)


def is_valid_purchase() -> Column:
    """Return a predicate that is true for :func:`parse_purchases` rows that pass validation."""
    return all_not_null(VALIDATED_COLUMNS)


def filter_valid_purchases(
    raw_df: DataFrame, time_pattern: str | None = None
) -> DataFrame:
    """Return the parsed purchases that pass validation, including duplicates."""
    return parse_purchases(raw_df, time_pattern).filter(is_valid_purchase())


def clean_purchases(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Return parsed, deduplicated purchases with valid timestamps, IPv4 address and 0/1 label."""
    return deduplicate_by_key(filter_valid_purchases(raw_df, time_pattern), KEY)


def get_first_purchases(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the cleaned purchases with the smallest keys, shuffling only keys to find them."""
    valid_df = filter_valid_purchases(raw_df)
    keys_df = valid_df.select(KEY).distinct().orderBy(KEY).limit(limit)
    return deduplicate_by_key(
        join_lookup(valid_df, keys_df, [KEY], "left_semi"), KEY
    ).orderBy(KEY)


def get_rejected_purchases(
    raw_df: DataFrame, time_pattern: str | None = None
) -> DataFrame:
    """Return raw rows that fail validation, with a ``bad_<column>`` flag for all four checks."""
    require_columns(raw_df, RAW_PURCHASES, "the purchase export")
    parse_exprs = _parse_exprs(time_pattern) | {LABEL: to_binary_label(LABEL)}
    error_flags = {f"bad_{name}": expr.isNull() for name, expr in parse_exprs.items()}
    return raw_df.withColumns(error_flags).filter(reduce(or_, map(col, error_flags)))


def rejected_purchases(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Return the distinct rows of :func:`get_rejected_purchases` with a ``copies`` count."""
    return _deduplicate_with_counts(get_rejected_purchases(raw_df, time_pattern))


def get_card_feature_columns(cards_df: DataFrame) -> tuple[str, ...]:
    """Return the feature columns of a card table: all columns except the key and the label."""
    return tuple(name for name in cards_df.columns if name.lower() not in (KEY, LABEL))


def parse_cards(raw_df: DataFrame) -> DataFrame:
    """Cast the label to an integer. Invalid labels and non-finite features become null."""
    require_columns(raw_df, (KEY, LABEL), "the card export")
    return _normalize_label_and_nulls(raw_df)


def clean_cards(raw_df: DataFrame) -> DataFrame:
    """Return parsed, deduplicated payments with a 0/1 label, keeping rows with missing features."""
    return deduplicate_by_key(parse_cards(raw_df).filter(col(LABEL).isNotNull()), KEY)


def get_rejected_cards(raw_df: DataFrame) -> DataFrame:
    """Return distinct payments with an invalid label, with a ``reason`` and a ``copies`` count."""
    label = col(LABEL)
    reason = when(label.isNull() | label.isNaN(), "missing label").otherwise(
        "unknown label"
    )
    return _deduplicate_with_counts(
        raw_df.filter(to_binary_label(LABEL).isNull()).withColumn("reason", reason)
    )


def clean_ranges(raw_df: DataFrame) -> DataFrame:
    """Return distinct ``lower_int``, ``upper_int`` and ``country`` with a ``source_rows`` count.

    Invalid bounds are rejected, not repaired. Overlaps are kept for geolocation to resolve.
    """
    return (
        _with_numeric_bounds(raw_df)
        .groupBy("lower_int", "upper_int", text_or_null("country").alias("country"))
        .agg(count("*").alias("source_rows"))
        .filter(col("lower_int") <= col("upper_int"))
    )


def get_rejected_ranges(raw_df: DataFrame) -> DataFrame:
    """Return distinct IP ranges with invalid bounds, with a ``reason`` and a ``copies`` count."""
    lower = text_or_null("lower_bound_ip_address")
    upper = text_or_null("upper_bound_ip_address")
    reason = (
        when(lower.isNull() | upper.isNull(), "missing bound")
        .when(~all_not_null(["lower_int", "upper_int"]), "malformed bound")
        .when(col("lower_int") > col("upper_int"), "swapped bounds")
    )
    flagged_df = (
        _with_numeric_bounds(raw_df)
        .withColumn("reason", reason)
        .drop("lower_int", "upper_int")
    )
    return _deduplicate_with_counts(flagged_df.filter(col("reason").isNotNull()))


def with_dotted_addresses(raw_df: DataFrame) -> DataFrame:
    """Convert numeric IP addresses and range bounds to dotted notation, truncating fractions."""
    for name in (name for name in raw_df.columns if name.endswith("ip_address")):
        ip_int = F.expr(parse_value(quoted(name), "double")).try_cast("bigint")
        raw_df = raw_df.withColumn(name, coalesce(long_to_ipv4(ip_int), quoted(name)))
    return raw_df


def missing_to_null_exprs(df: DataFrame) -> dict[str, Column]:
    """Return an expression per string or floating-point column that maps missing values to null."""
    normalizers = {
        "string": text_or_null,
        "double": finite_or_null,
        "float": finite_or_null,
    }
    return {
        name: normalizers[dtype](name)
        for name, dtype in df.dtypes
        if dtype in normalizers
    }


def _normalize_label_and_nulls(raw_df: DataFrame) -> DataFrame:
    labelled_df = with_expensive_columns(raw_df, {LABEL: to_binary_label(LABEL)})
    return labelled_df.withColumns(missing_to_null_exprs(labelled_df))


def _parse_exprs(time_pattern: str | None) -> dict[str, Column]:
    return {
        "signup_time": parse_timestamp("signup_time", time_pattern),
        "purchase_time": parse_timestamp("purchase_time", time_pattern),
        "ip_address": ipv4_to_long("ip_address"),
    }


def _with_numeric_bounds(raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, RAW_RANGES, "the IP range table")
    bound_exprs = {
        f"{bound}_int": ipv4_to_long(f"{bound}_bound_ip_address")
        for bound in ("lower", "upper")
    }
    return with_expensive_columns(raw_df, bound_exprs)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("copies"))
