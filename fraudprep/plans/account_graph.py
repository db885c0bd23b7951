"""Graph analysis of accounts linked by a shared device or numeric IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr

from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.graphs import (
    connected_components,
    find_nearest_sources,
    index_shared_entities,
    propagate_scores,
)
from fraudprep.operators.joins import join_lookup
from fraudprep.plans.fraud_rates import fraud_count_aggs
from fraudprep.schemas import LABEL


class AccountGraph:
    """Graph built from cleaned purchases. Reports have one row per user, even an isolated one."""

    def __init__(self, purchases_df: DataFrame):
        purchases_df = checkpoint(
            purchases_df.select("user_id", "device_id", "ip_int", LABEL)
        )
        self._fraud_share = purchases_df.agg(avg(LABEL))
        user_purchases_df = purchases_df.filter(
            "user_id IS NOT NULL"
        ).withColumnRenamed("user_id", "member")
        entity_expr = expr(
            "explode(array('device ' || device_id, 'ip ' || ip_int)) AS thing"
        )
        self._uses = checkpoint(
            user_purchases_df.select("member", entity_expr).dropna().distinct()
        )
        self._shared = checkpoint(index_shared_entities(self._uses))
        self._users = user_purchases_df.groupBy("member").agg(*fraud_count_aggs())

    def rings(self) -> DataFrame:
        """Return each user's ring (connected component) with its user, purchase and fraud counts.

        ``ring_id`` is the smallest user ID in the ring.
        """
        components_df = connected_components(self._shared)
        users_df = checkpoint(
            self._users.join(components_df, "member", "left").withColumn(
                "component", coalesce("component", "member")
            )
        )
        rings_df = users_df.groupBy("component").agg(
            F.min("member").alias("ring_id"),
            count("*").alias("ring_users"),
            F.sum("purchases").alias("ring_purchases"),
            F.sum("fraud_purchases").alias("ring_fraud_purchases"),
        )
        members_df = users_df.selectExpr("member AS user_id", "component")
        return join_lookup(members_df, rings_df, ["component"], "inner").drop(
            "component"
        )

    def hops_to_fraud(self) -> DataFrame:
        """Return each user's hop count to the nearest user with fraud, or null if unreachable."""
        fraud_users_df = self._users.filter("fraud_purchases > 0")
        distances_df = find_nearest_sources(self._shared, fraud_users_df)
        return self._users.join(distances_df, "member", "left").selectExpr(
            "member AS user_id", "hops", "source AS nearest_fraud_user_id"
        )

    def propagated_risk(self) -> DataFrame:
        """Return each user's ``prior`` and their ``risk`` after propagation through the graph.

        The prior is the user's fraud rate, smoothed with one pseudo-purchase at the global rate.
        """
        smoothed_fraud_count = col("fraud_purchases") + (
            self._fraud_share.first()[0] or 0.0
        )
        priors_df = self._users.select(
            "member", (smoothed_fraud_count / (col("purchases") + 1)).alias("prior")
        )
        entity_counts_df = self._uses.groupBy("member").agg(count("*").alias("things"))
        risks_df = propagate_scores(
            self._shared, priors_df.join(entity_counts_df, "member")
        )
        return priors_df.join(risks_df, "member", "left").selectExpr(
            "member AS user_id", "prior", "coalesce(value, prior) AS risk"
        )
