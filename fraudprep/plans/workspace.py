"""Layout of the tables and artifacts in an output directory."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fraudprep.operators.one_hot import OneHotEncoder
from fraudprep.operators.scaling import Scaler
from fraudprep.plans.bundles import Bundle
from fraudprep.plans.classifiers import FraudModel
from fraudprep.plans.feature_updates import (
    FEATURE_CHANGE_COLUMNS,
    IncrementalFeatureTable,
)
from fraudprep.plans.geolocation import GeolocationMode
from fraudprep.schemas import (
    FEATURED_PURCHASES,
    KEY,
    LABEL,
    MERGED_PURCHASES,
    REJECTED_MESSAGES,
    VERSION_ORDER,
    to_ddl,
)
from fraudprep.session import new_shared_path
from fraudprep.sources.incremental import UpsertTable
from fraudprep.sources.saved import CsvTable, ParquetTable, ArtifactStore, State
from fraudprep.streaming.runner import StreamOutput


class Workspace:
    """An output directory. ``root`` defaults to a new directory in the shared scratch space.

    Every result is a :class:`~fraudprep.sources.versions.VersionedFolder`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_shared_path(spark, "results")
        self.purchase_stage = CsvTable(
            spark, self.path("purchase_stage"), FEATURED_PURCHASES
        )
        self.card_stage = CsvTable(
            spark,
            self.path("card_stage"),
            {KEY: "bigint", LABEL: "int"},
            other_type="double",
        )
        self.class_balance = self.table("class_balance")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name))

    def feature_table(
        self, mode: GeolocationMode = GeolocationMode.CONTAINMENT
    ) -> ParquetTable:
        """Return the feature table of the export alone. Containment mode gives the base table."""
        is_base_table = GeolocationMode(mode) is GeolocationMode.CONTAINMENT
        return self.table(
            "purchase_features" if is_base_table else f"purchase_features_{mode}"
        )

    def pinned(self, name: str) -> str:
        """Suffix ``name`` with the base feature table version, so a rebuild resets the result."""
        return f"{name}-on-{self.feature_table().current().rpartition('/')[2]}"

    def updated_features(self) -> IncrementalFeatureTable:
        """Return the base feature table with every feed applied since it was built."""
        schema = StructType.fromDDL(to_ddl(FEATURE_CHANGE_COLUMNS))
        changes = UpsertTable(
            self.spark, self.path(self.pinned("feature_changes")), schema, [KEY]
        )
        return IncrementalFeatureTable(self.feature_table().read(), changes)

    def saved_or_learned(
        self,
        get_store: Callable[[str], ArtifactStore[State]],
        dataset: str,
        fit: Callable[[], State],
    ) -> State:
        """Load the artifact explicitly saved by a job, or else fit one per base table version."""
        if get_store(dataset).live():
            return get_store(dataset).load()
        return get_store(self.pinned(dataset)).load_or_learn(fit)

    def rejected_messages(self) -> UpsertTable:
        """Return the table of invalid messages from all feeds so far."""
        schema = StructType.fromDDL(to_ddl(REJECTED_MESSAGES))
        return UpsertTable(
            self.spark, self.path("quarantine/feed"), schema, ["message_id"]
        )

    def merged_purchases(self) -> UpsertTable:
        """Return the table of cleaned purchases with all feeds so far merged in."""
        schema = StructType.fromDDL(to_ddl(MERGED_PURCHASES))
        return UpsertTable(
            self.spark, self.path("merged_purchases"), schema, [KEY], VERSION_ORDER
        )

    def quarantine(self, name: str) -> ParquetTable:
        """Return the table of an input's rejected rows or lines, with their rejection reasons."""
        return self.table(f"quarantine/{name}")

    def bundle(self, name: str = "all") -> Bundle:
        """Return the train and test sets of the full job, or of a job on only the named dataset."""
        return Bundle(self.spark, self.path(f"bundles/{name}"))

    def scales(self, dataset: str) -> ArtifactStore[Scaler]:
        return ArtifactStore(self.spark, self.path(f"scales/{dataset}"), Scaler)

    def categories(self, dataset: str) -> ArtifactStore[OneHotEncoder]:
        return ArtifactStore(
            self.spark, self.path(f"categories/{dataset}"), OneHotEncoder
        )

    def model(self, dataset: str) -> ArtifactStore[FraudModel]:
        return ArtifactStore(self.spark, self.path(f"models/{dataset}"), FraudModel)

    def stream(self, name: str, interval: str | None = None) -> StreamOutput:
        """Return the output tables and progress state of the named stream."""
        return StreamOutput(self.spark, self.path(f"streams/{name}"), interval)
