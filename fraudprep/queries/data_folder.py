"""Access to the raw tables in a data folder, and the preprocessing steps shared by most jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudprep.operators.dedup import deduplicate_hot_keys
from fraudprep.operators.reshape import union_with_source_name
from fraudprep.plans import cleaning
from fraudprep.plans.features import add_features
from fraudprep.plans.geolocation import GeolocationMode, Geolocator
from fraudprep.schemas import CREDIT, FRAUD, KEY, Dataset
from fraudprep.session import map_concurrently, run_concurrently
from fraudprep.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each raw table as ``<name>.parquet``. Nothing is cached across calls."""

    spark: SparkSession
    path: str

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path, name)

    def purchases(self) -> DataFrame:
        return cleaning.clean_purchases(self.raw("shop_purchases"))

    def cards(self) -> DataFrame:
        return cleaning.clean_cards(self.raw("card_payments"))

    def ranges(self, table_name: str = "ip_ranges") -> DataFrame:
        return cleaning.clean_ranges(self.raw(table_name))

    def geolocator(
        self, mode: GeolocationMode = GeolocationMode.CONTAINMENT
    ) -> Geolocator:
        return Geolocator(self.ranges(), mode)

    def located_purchases(self) -> DataFrame:
        return self.geolocator().locate(self.purchases())

    def located_with_copies(self, geolocator: Geolocator | None = None) -> DataFrame:
        """Return geolocated purchases that may still contain duplicates.

        This avoids a shuffle for downstream steps that deduplicate as part of their own shuffle.
        """
        raw_df, geolocator = run_concurrently(
            self.spark,
            lambda: deduplicate_hot_keys(self.raw("shop_purchases"), KEY),
            lambda: geolocator or self.geolocator(),
        )
        return geolocator.locate(cleaning.filter_valid_purchases(raw_df))

    def featured_purchases(self, geolocator: Geolocator | None = None) -> DataFrame:
        return add_features(self.located_with_copies(geolocator))

    def labelled(self, dataset: Dataset) -> DataFrame:
        """Return the table containing the dataset's features and label."""
        return self.featured_purchases() if dataset == FRAUD else self.cards()

    def for_both_datasets(
        self, build_report: Callable[[DataFrame, Dataset], DataFrame]
    ) -> DataFrame:
        """Union the reports for both labelled tables, with a leading ``dataset`` column."""
        fraud_df, credit_df = map_concurrently(
            self.spark,
            lambda dataset: build_report(self.labelled(dataset), dataset),
            (FRAUD, CREDIT),
        )
        return union_with_source_name(
            {FRAUD.name: fraud_df, CREDIT.name: credit_df}, "dataset"
        )
