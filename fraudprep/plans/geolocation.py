"""Geolocate purchases to countries by IP address.

``ranges`` is always the output of :func:`fraudprep.plans.cleaning.clean_ranges`, and purchases must
have the numeric IP address column ``ip_int``.
"""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, lit, when

from fraudprep.functions.addresses import MAX_IPV4_ADDRESS, address_block, ipv4_to_long
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.counts import most_frequent
from fraudprep.operators.intervals import (
    SegmentIndex,
    build_forward_asof_segments,
    find_gaps,
    resolve_overlapping_ranges,
    merge_adjacent_segments,
)
from fraudprep.operators.reshape import with_expensive_columns
from fraudprep.plans.fraud_rates import fraud_count_aggs
from fraudprep.session import map_concurrently


class GeolocationMode(StrEnum):
    """Strategy for matching an IP address to a range.

    ``CONTAINMENT`` matches the range that contains the address. ``FORWARD`` matches the first range
    that starts at or above it, which is usually the *next* range. It exists to reproduce tables
    that were built with a forward as-of join.
    """

    CONTAINMENT = "containment"
    FORWARD = "forward"


class Geolocator:
    """An index over one version of the IP ranges, built once and reused for tables or streams."""

    def __init__(
        self, ranges: DataFrame, mode: GeolocationMode = GeolocationMode.CONTAINMENT
    ):
        is_forward = GeolocationMode(mode) is GeolocationMode.FORWARD
        segments = (
            _next_range_segments(ranges) if is_forward else _containing_segments(ranges)
        )
        self._index = SegmentIndex(
            segments.select("first", "last", "country", lit(True).alias("_found"))
        )

    def locate(self, purchases: DataFrame) -> DataFrame:
        """Add ``country`` and drop unmatched purchases. A matched range may have a null country."""
        return self._index.join_onto(purchases, "ip_int").drop("_found")

    def annotate(
        self, purchases: DataFrame, matched_column: str, country_column: str
    ) -> DataFrame:
        """Add a match flag and the country under the given column names, keeping all purchases."""
        return (
            self._index.join_onto(purchases, "ip_int", "left")
            .withColumn("_found", col("_found").isNotNull())
            .withColumnsRenamed({"_found": matched_column, "country": country_column})
        )

    def unlocated(self, purchases: DataFrame) -> DataFrame:
        """Return the unmatched purchases that :meth:`locate` drops."""
        return self._index.join_onto(purchases, "ip_int", "left_anti")


def with_next_range(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the bounds and country of the first range that starts at or above each address."""
    return SegmentIndex(_next_range_segments(ranges)).join_onto(
        purchases, "ip_int", "left"
    )


def build_coverage_segments(ranges: DataFrame) -> DataFrame:
    """Split the IPv4 space into maximal segments with one country, a null country, or no range."""
    covered = checkpoint(
        merge_adjacent_segments(_containing_segments(ranges), ["country"])
    )
    gaps = find_gaps(covered, 0, MAX_IPV4_ADDRESS)
    return (
        covered.withColumn("covered", lit(True))
        .unionByName(gaps.withColumn("covered", lit(False)), allowMissingColumns=True)
        .selectExpr("first AS first_ip", "last AS last_ip", "covered", "country")
    )


def top_countries(
    raw_purchases: DataFrame, ranges: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top countries by raw row count. Duplicates count; only the IP must be valid."""
    parsed = with_expensive_columns(
        raw_purchases, {"ip_int": ipv4_to_long("ip_address")}
    )
    geolocated = Geolocator(ranges).locate(parsed)
    return most_frequent(geolocated, "country", limit).toDF(
        "country_rank", "country", "purchases"
    )


def compare_modes(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count purchases and fraud for each combination of results from the two geolocation modes."""
    containment_columns = ("contained", "containing_country")
    forward_columns = ("forward_matched", "forward_country")
    containment_locator, forward_locator = map_concurrently(
        ranges.sparkSession,
        lambda mode: Geolocator(ranges, mode),
        (GeolocationMode.CONTAINMENT, GeolocationMode.FORWARD),
    )
    annotated = forward_locator.annotate(
        containment_locator.annotate(purchases, *containment_columns), *forward_columns
    )
    return annotated.groupBy(*containment_columns, *forward_columns).agg(
        *fraud_count_aggs()
    )


def summarize_unlocated_blocks(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """Summarize the purchases that match no IP range, per /16 block (65,536 addresses)."""
    return (
        Geolocator(ranges)
        .unlocated(purchases)
        .groupBy(address_block(col("ip_int")).alias("address_block"))
        .agg(*fraud_count_aggs(), count_distinct("ip_int").alias("addresses"))
    )


def find_location_changes(
    purchases: DataFrame, old_ranges: DataFrame, new_ranges: DataFrame
) -> DataFrame:
    """Return purchases whose location is ``gained``, ``lost`` or ``moved`` under the new ranges."""
    old_locator, new_locator = map_concurrently(
        purchases.sparkSession, Geolocator, (old_ranges, new_ranges)
    )
    annotated = new_locator.annotate(
        old_locator.annotate(purchases, "in_old", "old_country"),
        "in_new",
        "new_country",
    )
    in_old, in_new = col("in_old"), col("in_new")
    change_kind = (
        when(in_new & ~in_old, "gained")
        .when(in_old & ~in_new, "lost")
        .when(~col("old_country").eqNullSafe(col("new_country")), "moved")
    )
    return annotated.select(
        "txn_id",
        "ip_int",
        "old_country",
        "new_country",
        change_kind.alias("change_kind"),
    ).filter(col("change_kind").isNotNull())


def _containing_segments(ranges: DataFrame) -> DataFrame:
    bounds = ranges.withColumnsRenamed({"lower_int": "first", "upper_int": "last"})
    return resolve_overlapping_ranges(bounds, "country")


def _next_range_segments(ranges: DataFrame) -> DataFrame:
    candidates = ranges.select("lower_int", "upper_int", "country")
    return build_forward_asof_segments(
        candidates, "lower_int", 0, ["upper_int", asc_nulls_last("country")]
    )
