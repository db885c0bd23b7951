"""Apply a feed of new and corrected purchases to saved tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from fraudprep.functions.values import quoted
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.dedup import top_n_per_key
from fraudprep.operators.encoding import FeatureEncoder
from fraudprep.operators.hash_filter import HashFilter
from fraudprep.operators.joins import Lookup, join_lookup
from fraudprep.plans.cleaning import filter_valid_purchases
from fraudprep.plans.features import add_features, with_time_features
from fraudprep.plans.geolocation import Geolocator
from fraudprep.schemas import DERIVED_FEATURES, KEY, VERSION_ORDER
from fraudprep.sources.incremental import UpsertTable

# For each entity key, the features that can change when an entity gains or loses a purchase.
FEATURES_BY_ENTITY_KEY = {
    "user_id": (
        "user_transaction_count",
        "time_diff_prev_purchase_hours",
        "user_avg_gap_hours",
    ),
    "device_id": ("device_usage_count",),
    "ip_address": ("ip_usage_count",),
}
_AFFECTED_FLAG_COLUMNS = tuple(f"_touched_{key}" for key in FEATURES_BY_ENTITY_KEY)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest message for each purchase."""
    return top_n_per_key(versions, [KEY], [desc(name) for name in VERSION_ORDER])


def get_latest_valid_messages(raw_feed: DataFrame) -> Lookup:
    """Return the latest valid message for each purchase, cast to the cleaned purchase types."""
    return Lookup.of(get_latest_versions(filter_valid_purchases(raw_feed)))


def with_default_lineage(purchases: DataFrame) -> DataFrame:
    """Add the lineage columns, with their default values, to cleaned purchases."""
    return purchases.selectExpr(
        "*",
        "bigint(NULL) AS message_id",
        "'kept' AS change_kind",
        "CAST(NULL AS timestamp_ntz) AS received_at",
    )


def upsert_messages(purchases: UpsertTable, messages: Lookup) -> None:
    """Upsert the latest messages into the saved purchases, replacing older versions in full.

    Only the messages are written, and only keys and lineage are read. Each row records its source
    message, so replaying a feed, even after a newer one, is idempotent.
    """
    exported_keys = purchases.unmerged().filter("change_kind != 'inserted'").select(KEY)
    replaced_keys = messages.join_onto(exported_keys, [KEY], "left_semi").distinct()
    change_kinds = replaced_keys.withColumn("change_kind", lit("replaced"))
    changes = messages.table.join(change_kinds, KEY, "left").fillna(
        {"change_kind": "inserted"}
    )
    purchases.write_batch(changes, purchases.next_batch_id())


def compute_changed_features(
    existing: DataFrame,
    messages: Lookup,
    geolocator: Geolocator,
    only_winners: bool = False,
) -> DataFrame:
    """Return the feature table rows that would change in a full rebuild including ``messages``.

    These are the geolocated messages, flagged ``from_feed``, and the purchases whose features they
    change. If the messages are small enough to broadcast, only the purchases of the affected users,
    devices and IP addresses are recomputed. Otherwise, selecting those would take three shuffles of
    the whole table, so all purchases are recomputed, which takes one.

    ``only_winners`` returns just the ``from_feed`` rows. Their features depend only on the keys and
    timestamps of the existing purchases, so no other columns are read or shuffled, and the table is
    filtered to the affected entities regardless of the number of messages.
    """
    incoming = with_time_features(geolocator.locate(messages.table)).drop("ip_int")
    incoming = incoming.withColumn("from_feed", lit(True))
    existing = existing.withColumn("from_feed", lit(False))
    if only_winners:
        incoming = existing.limit(0).unionByName(incoming, allowMissingColumns=True)
        return _compute_incoming_features(existing, messages, incoming)
    retained = messages.join_onto(existing, [KEY], "left_anti")
    merged = retained.unionByName(incoming, allowMissingColumns=True)

    if messages.is_small:
        replaced = messages.join_onto(existing, [KEY], "left_semi")
        changed_entities = replaced.select(*FEATURES_BY_ENTITY_KEY).union(
            incoming.select(*FEATURES_BY_ENTITY_KEY)
        )
        affected = checkpoint(_get_affected_entity_purchases(merged, changed_entities))
    else:
        affected = checkpoint(merged).withColumns(
            dict.fromkeys(_AFFECTED_FLAG_COLUMNS, lit(True))
        )
    # Only flagged entities are sure to have all their purchases here; others keep saved values.
    resolved_features = {
        name: expr(f"IF(_touched_{key}, {name}, _saved.{name})")
        for key, names in FEATURES_BY_ENTITY_KEY.items()
        for name in names
    }
    features = struct(*DERIVED_FEATURES)
    recomputed = add_features(affected.withColumn("_saved", features)).withColumns(
        resolved_features
    )
    is_changed = col("from_feed") | (features != col("_saved"))
    return recomputed.filter(is_changed).select(*map(quoted, merged.columns))


def _compute_incoming_features(
    existing: DataFrame, messages: Lookup, incoming: DataFrame
) -> DataFrame:
    """Compute features for ``incoming``, the geolocated messages, using the existing purchases."""
    history = existing.select(KEY, "purchase_time", *FEATURES_BY_ENTITY_KEY)
    related = _get_affected_entity_purchases(history, incoming).drop(
        *_AFFECTED_FLAG_COLUMNS
    )
    # The replaced keys may be small enough to broadcast even when the messages are far too large.
    replaced_keys = messages.join_onto(existing.select(KEY), [KEY], "left_semi")
    retained = join_lookup(related, replaced_keys, [KEY], "left_anti")

    # A null uses as much sort memory as a number, so pack the columns that only the incoming rows
    # have into a single struct.
    input_columns = [*history.columns, "signup_time"]
    payload = struct(
        *map(quoted, incoming.drop(*input_columns, *DERIVED_FEATURES).columns)
    )
    packed = incoming.select(*input_columns, payload.alias("_others"))
    featurized = add_features(
        checkpoint(packed.unionByName(retained, allowMissingColumns=True))
    )
    unpacked = featurized.filter("_others IS NOT NULL").select("*", "_others.*")
    return unpacked.select(*map(quoted, incoming.columns))


def _get_affected_entity_purchases(
    purchases: DataFrame, changed_entities: DataFrame
) -> DataFrame:
    """Return all purchases of ``changed_entities``. ``_touched_<column>`` flags the matching key.

    The hash filter allows a few false positives, which only cause extra recomputation.
    """
    entity_hashes = [xxhash64(lit(key), key) for key in FEATURES_BY_ENTITY_KEY]
    hash_filter = HashFilter.of(changed_entities, explode(array(*entity_hashes)))
    for entity_hash, flag_column in zip(entity_hashes, _AFFECTED_FLAG_COLUMNS):
        purchases = hash_filter.mark(purchases, entity_hash, flag_column)
    return purchases.filter(" OR ".join(_AFFECTED_FLAG_COLUMNS))


def compute_feature_drift(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Return one row per feature measuring the drift of ``df`` from the encoder's training data.

    Numeric features without drift have ``mean_z`` 0 and ``deviation_z`` 1. ``unseen_count`` is the
    number of rows whose category is unknown to the encoder.
    """

    def build_summary_sql(
        feature: str, mean_sql: str, stddev_sql: str, unseen_sql: str
    ) -> str:
        return f"""named_struct(
            'feature', '{feature}',
            'row_count', count(*),
            'missing_count', count_if({feature} IS NULL),
            'mean_z', double({mean_sql}),
            'deviation_z', double({stddev_sql}),
            'unseen_count', bigint({unseen_sql}))"""

    numeric_exprs = [
        build_summary_sql(name, f"avg({name}_z)", f"stddev_pop({name}_z)", "NULL")
        for name in encoder.numeric
    ]
    categorical_exprs = [
        build_summary_sql(name, "NULL", "NULL", f"count_if({name}_category_no IS NULL)")
        for name in encoder.categorical
    ]
    summaries = array(*map(expr, numeric_exprs + categorical_exprs)).alias("summaries")
    return encoder.with_parts(df).agg(summaries).select(inline("summaries"))
