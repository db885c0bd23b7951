"""Fraud counts and rates of geolocated purchases, aggregated by several dimensions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from fraudprep.functions.times import interval
from fraudprep.operators.counts import with_share
from fraudprep.operators.reshape import unpivot_as_strings
from fraudprep.plans.features import with_time_features
from fraudprep.schemas import LABEL

# Exclusive upper bounds on the time since signup. A purchase gets the first matching band.
SIGNUP_DELAY_BANDS = {
    "before_signup": timedelta(0),
    "under_1_minute": timedelta(minutes=1),
    "under_1_hour": timedelta(hours=1),
    "under_1_day": timedelta(days=1),
    "under_30_days": timedelta(days=30),
}
PROFILED_CATEGORIES = ("source", "browser", "sex")


def is_fraud() -> Column:
    return col(LABEL) == 1


def fraud_count_aggs() -> list[Column]:
    """Return the ``purchases`` and ``fraud_purchases`` aggregate expressions."""
    return [
        count("*").alias("purchases"),
        count_if(is_fraud()).alias("fraud_purchases"),
    ]


def fraud_rate_aggs() -> list[Column]:
    """Return the :func:`fraud_count_aggs` expressions plus ``fraud_rate``."""
    return [
        *fraud_count_aggs(),
        (count_if(is_fraud()) / count("*")).alias("fraud_rate"),
    ]


def aggregate_by_country(purchases: DataFrame) -> DataFrame:
    """Compute counts, fraud rate, distinct users and value totals per country, including null."""

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0.0))

    return purchases.groupBy("country").agg(
        *fraud_rate_aggs(),
        count_distinct("user_id").alias("user_count"),
        sum_or_zero(col("purchase_value")).alias("total_value"),
        sum_or_zero(when(is_fraud(), col("purchase_value"))).alias("fraud_value"),
    )


def aggregate_by_hour_and_weekday(purchases: DataFrame) -> DataFrame:
    """Compute counts and fraud rate over a weekday and hour cube. Nulls mark the total rows."""
    featurized = with_time_features(purchases)
    return featurized.cube("day_of_week", "hour_of_day").agg(*fraud_rate_aggs())


def aggregate_by_signup_delay(purchases: DataFrame) -> DataFrame:
    """Compute counts, fraud rate and share of all fraud per signup-to-purchase delay band."""
    delay = col("purchase_time") - col("signup_time")
    bands = (
        when(delay < interval(limit), name)
        for name, limit in SIGNUP_DELAY_BANDS.items()
    )
    band = coalesce(*bands, lit("later")).alias("delay_band")
    rates = purchases.groupBy(band).agg(*fraud_rate_aggs())
    return with_share(rates, "fraud_purchases", "share_of_fraud")


def aggregate_by_category(purchases: DataFrame) -> DataFrame:
    """Compute counts, fraud rate and share of all purchases per traffic source, browser and sex."""
    rates = (
        unpivot_as_strings(
            purchases, [LABEL], PROFILED_CATEGORIES, "feature", "category"
        )
        .groupBy("feature", "category")
        .agg(*fraud_rate_aggs())
    )
    return with_share(rates, "purchases", copies=len(PROFILED_CATEGORIES))


def aggregate_by_shared_device_and_ip(purchases: DataFrame) -> DataFrame:
    """Compute usage and fraud rate for each device and IP address shared by multiple accounts."""
    id_columns = ["user_id", "purchase_time", LABEL]
    return (
        unpivot_as_strings(
            purchases, id_columns, ["device_id", "ip_address"], "key_kind", "key_value"
        )
        .filter(col("key_value").isNotNull())
        .groupBy("key_kind", "key_value")
        .agg(
            count_distinct("user_id").alias("user_count"),
            *fraud_rate_aggs(),
            F.min("purchase_time").alias("first_seen"),
            F.max("purchase_time").alias("last_seen"),
        )
        .filter(col("user_count") >= 2)
    )
