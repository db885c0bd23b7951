"""Data quality audits: missing values, row count reconciliation and replayed charges."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from fraudprep.functions.values import all_not_null, quoted
from fraudprep.operators.reshape import get_name_at_position, union_with_source_name
from fraudprep.plans.cleaning import (
    get_card_feature_columns,
    is_valid_purchase,
    missing_to_null_exprs,
    parse_cards,
    parse_purchases,
)
from fraudprep.plans.geolocation import Geolocator
from fraudprep.schemas import CREDIT, FRAUD, KEY, LABEL

# A geolocated purchase has all ten numeric features if and only if these columns are non-null.
FEATURE_SOURCES = ("purchase_value", "age", "user_id", "device_id")


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, NaN, infinite and empty-string values in each column of each table."""
    return union_with_source_name(
        {name: _count_missing_by_column(df) for name, df in tables.items()},
        "table_name",
    )


def reconcile_row_counts(
    raw_purchases_df: DataFrame, raw_cards_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Count the duplicate, rejected, unlocated, incomplete and usable raw rows per dataset."""
    purchases_df = Geolocator(ranges_df).annotate(
        parse_purchases(raw_purchases_df), "located", "country"
    )
    fraud_counts_df = _count_rows_by_outcome(
        purchases_df, is_valid_purchase(), col("located"), all_not_null(FEATURE_SOURCES)
    )
    has_features = all_not_null(get_card_feature_columns(raw_cards_df))
    credit_counts_df = _count_rows_by_outcome(
        parse_cards(raw_cards_df), all_not_null([LABEL]), lit(True), has_features
    )
    return union_with_source_name(
        {FRAUD.name: fraud_counts_df, CREDIT.name: credit_counts_df}, "dataset"
    )


def find_replayed_charges(cards_df: DataFrame) -> DataFrame:
    """Return one row per group of cleaned payments with identical features but different keys.

    Cleaning keeps them all, so they can appear in both the train and test sets. An export without
    keys would have been deduplicated to one row per label in each group.
    """
    feature_cols = [quoted(name) for name in get_card_feature_columns(cards_df)]
    agg_exprs = {
        "first_txn_id": F.min(KEY),
        "last_txn_id": F.max(KEY),
        "charges": count("*"),
        "fraud_charges": count_if(col(LABEL) == 1),
    }
    groups_df = cards_df.groupBy(feature_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return groups_df.filter("charges > 1").select(*agg_exprs)


def _count_missing_by_column(df: DataFrame) -> DataFrame:
    null_counts_sql = ", ".join(
        f"count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    return (
        df.withColumns(missing_to_null_exprs(df))
        .selectExpr("count(*) AS row_count", f"array({null_counts_sql}) AS missing")
        .select("row_count", posexplode("missing").alias("position", "missing_count"))
        .select(
            get_name_at_position(df.columns, "position").alias("column_name"),
            "row_count",
            "missing_count",
            try_divide("missing_count", "row_count").alias("missing_share"),
        )
    )


def _count_rows_by_outcome(
    parsed_df: DataFrame, is_valid: Column, is_located: Column, is_complete: Column
) -> DataFrame:
    """Count each distinct row under the first check it fails, or as usable if it passes all."""
    outcome_conditions = {
        "rejected_rows": ~is_valid,
        "unlocated_rows": ~is_located,
        "incomplete_rows": ~is_complete,
        "usable_rows": lit(True),
    }
    outcome = coalesce(
        *(
            when(condition, index)
            for index, condition in enumerate(outcome_conditions.values())
        )
    )
    raw_count = coalesce(F.sum("count"), lit(0))
    return (
        parsed_df.groupBy(KEY, outcome.alias("fate"))
        .count()
        .agg(
            raw_count.alias("raw_rows"),
            (raw_count - count("*")).alias("repeated_rows"),
            *(
                count_if(col("fate") == index).alias(name)
                for index, name in enumerate(outcome_conditions)
            ),
        )
    )
