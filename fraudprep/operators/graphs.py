"""Algorithms on a bipartite graph of members and the entities they share.

``edges_df`` always holds distinct ``(member, thing)`` pairs, where ``thing`` is the entity, and
must be cheap to scan. Members are never joined pairwise, so the cost of an entity is linear in its
number of members rather than quadratic.
"""

import math
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
)

from fraudprep.functions.draws import random_bits
from fraudprep.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)
from fraudprep.operators.joins import Lookup, estimate_table_bytes, join_lookup
from fraudprep.operators.reshape import union_all
from fraudprep.settings import SLICE_ROWS

# At this BFS depth, and each time it doubles, small components are split off and solved locally.
HOPS_BEFORE_SPLIT = 8

# Heavy-ball parameters for an update with eigenvalues in [0, 1/2] (Polyak, 1964). They reduce
# the error about sixfold per iteration, whereas the plain update only halves it.
STEP_SIZE = 4 / (1 + math.sqrt(0.5)) ** 2
MOMENTUM = ((1 - math.sqrt(0.5)) / (1 + math.sqrt(0.5))) ** 2


def index_shared_entities(edges_df: DataFrame) -> DataFrame:
    """Keep edges to entities with multiple members, replacing each entity with a numeric id."""
    shared_entities_df = edges_df.groupBy("thing").count().filter("count > 1")
    entity_ids_df = shared_entities_df.select(
        "thing", monotonically_increasing_id().alias("number")
    )
    return join_lookup(edges_df, entity_ids_df, ["thing"], "inner").selectExpr(
        "member", "number AS thing"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each connected ``member`` with a ``component``, the id of an arbitrary member of it.

    Uses randomized contraction: each iteration merges every member into the one within two hops
    that has the lowest random priority. The graph shrinks by a constant factor in expectation, so
    even long chains need only a logarithmic number of iterations (Bögeholz, Brand and Todor,
    ICDE 2020), and a star collapses in one.
    """
    hubs_df = edges_df.groupBy("thing").agg(F.min("member").alias("b"))
    member_edges_df = _materialize_distinct_edges(
        join_lookup(
            edges_df.withColumnRenamed("member", "a"), hubs_df, ["thing"], "inner"
        )
    )
    mappings = [_select_merge_targets(member_edges_df, seed=0)]
    while not (
        member_edges_df := _contract_edges(member_edges_df, mappings[-1])
    ).isEmpty():
        mappings.append(_select_merge_targets(member_edges_df, seed=len(mappings)))

    components_df = mappings.pop().table
    for mapping in reversed(mappings):
        final_labels_df = components_df.toDF("component", "final")
        components_df = join_lookup(
            mapping.table, final_labels_df, ["component"]
        ).selectExpr("member", "coalesce(final, component) AS component")
    return components_df


def _materialize_distinct_edges(pairs_df: DataFrame) -> DataFrame:
    member_edges_df = pairs_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_to_parquet(member_edges_df.distinct())


def _select_merge_targets(member_edges_df: DataFrame, seed: int) -> Lookup:
    def select_min_label(messages_df: DataFrame) -> Lookup:
        min_label = min_by("component", random_bits("component", seed, "merge"))
        return Lookup.of(
            messages_df.groupBy(col("to").alias("member")).agg(
                min_label.alias("component")
            )
        )

    endpoints = explode(array("a", "b"))
    adjacency_df = member_edges_df.withColumn("member", endpoints).select(
        "member", endpoints.alias("to")
    )
    one_hop_labels = select_min_label(
        adjacency_df.withColumnRenamed("member", "component")
    )
    return select_min_label(one_hop_labels.join_onto(adjacency_df, ["member"], "inner"))


def _contract_edges(member_edges_df: DataFrame, merge_targets: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        member_edges_df = merge_targets.join_onto(
            member_edges_df.withColumnRenamed(endpoint, "member"), ["member"], "inner"
        )
        member_edges_df = member_edges_df.drop("member").withColumnRenamed(
            "component", endpoint
        )
    return _materialize_distinct_edges(member_edges_df)


def find_nearest_sources(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return ``member``, nearest ``source`` and ``hops`` for each member reachable from a source.

    ``sources_df`` has a ``member`` column. Ties go to the smallest source id. This is a
    multi-source breadth-first search: each hop scans the edges and writes only the members reached.
    """
    frontier = Lookup.of(sources_df.selectExpr("member", "member AS source"))
    layers = []
    solved_dfs = []
    min_source = F.min("source").alias("source")
    for hops in count():
        layers.append(frontier.table.withColumn("hops", lit(hops)))
        if frontier.is_empty:
            return union_all(layers + solved_dfs)
        if hops >= HOPS_BEFORE_SPLIT and hops.bit_count() == 1:
            remaining_edges_df = join_lookup(
                edges_df,
                union_all(layers[:-1]).select("member"),
                ["member"],
                "left_anti",
            )
            labelled_edges_df = materialize_to_parquet(
                frontier.join_onto(remaining_edges_df, ["member"])
            )
            solved_df, unsolved_edges_df = _solve_small_components(
                labelled_edges_df, hops
            )
            solved_dfs.append(solved_df)
            edges_df = unsolved_edges_df.drop("source")
        entities_df = (
            frontier.join_onto(edges_df, ["member"], "inner")
            .groupBy("thing")
            .agg(min_source)
        )
        neighbours_df = (
            join_lookup(edges_df, entities_df, ["thing"], "inner")
            .groupBy("member")
            .agg(min_source)
        )
        # Any already visited neighbour of the frontier must be in one of the last two layers.
        frontier = Lookup.of(
            neighbours_df.join(union_all(layers[-2:]), "member", "left_anti")
        )


def _solve_small_components(
    labelled_edges_df: DataFrame, hops: int
) -> tuple[DataFrame, DataFrame]:
    """Finish the search locally for each component that fits in one task.

    Returns the newly reached members and the edges of the larger components. In
    ``labelled_edges_df``, ``source`` is set on the edges of the frontier, at depth ``hops``.
    """

    def run_bfs(component: pa.Table) -> pa.Table:
        entities_by_member = defaultdict(list)
        members_by_entity = defaultdict(list)
        visited = {}
        for edge in component.sort_by("source").to_pylist():
            entities_by_member[edge["member"]].append(edge["thing"])
            members_by_entity[edge["thing"]].append(edge["member"])
            if edge["source"] is not None:
                visited[edge["member"]] = edge | {"hops": hops}
        # The queue is initially sorted by source, so ties go to the smallest source id.
        queue = list(visited.values())
        frontier_size = len(visited)
        for row in queue:
            for entity in entities_by_member[row["member"]]:
                for neighbour in (
                    member
                    for member in members_by_entity.pop(entity, ())
                    if member not in visited
                ):
                    visited[neighbour] = row | {
                        "member": neighbour,
                        "hops": row["hops"] + 1,
                    }
                    queue.append(visited[neighbour])
        schema = pa.schema(
            {"member": pa.int64(), "source": pa.int64(), "hops": pa.int32()}
        )
        return pa.Table.from_pylist(queue[frontier_size:], schema)

    component_edges_df = checkpoint(
        join_lookup(
            labelled_edges_df,
            connected_components(labelled_edges_df),
            ["member"],
            "inner",
        )
    )
    sizes_df = component_edges_df.groupBy("component").agg(
        F.count("*"), F.count("source")
    )
    reachable_df = sizes_df.toDF("component", "uses", "frontier").filter("frontier > 0")
    component_edges_df = join_lookup(
        component_edges_df, reachable_df, ["component"], "inner"
    )
    is_small = col("uses") <= SLICE_ROWS.read(labelled_edges_df.sparkSession)
    small_components = component_edges_df.filter(is_small).groupBy("component")
    solved_df = small_components.applyInArrow(
        run_bfs, "member bigint, source bigint, hops int"
    )
    return solved_df, materialize_to_parquet(
        component_edges_df.filter(~is_small).select(labelled_edges_df.columns)
    )


def propagate_scores(
    edges_df: DataFrame, members_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Solve for each member's ``value``: half its prior plus half the mean value of its entities.

    An entity's value is the mean value of its members. ``members_df`` has ``member``, ``prior`` and
    ``things``, the member's total entity count. ``edges_df`` only needs the shared entities, because
    an unshared entity has the same value as its member. The result covers the members in
    ``edges_df``, and every value is within ``tolerance`` of the exact solution.
    """
    shared_counts_df = edges_df.groupBy("member").agg(F.count("*").alias("shared"))
    initial_df = members_df.join(shared_counts_df, "member").selectExpr(
        "member",
        "things * prior AS own",
        "things + shared AS weight",
        "prior AS value",
        "0d AS last_move",
    )
    state_df, scores_bytes = checkpoint_with_metrics(
        initial_df, estimate_table_bytes(initial_df.select("member", "value"))
    )
    state_aggs = [F.max(name).alias(name) for name in initial_df.columns[1:]]
    delta = expr(f"{STEP_SIZE}d * residual + {MOMENTUM}d * last_move")
    while True:
        scores = Lookup(state_df.select("member", "value"), scores_bytes)
        entity_scores_df = (
            scores.join_onto(edges_df, ["member"], "inner")
            .groupBy("thing")
            .avg("value")
        )
        messages_df = join_lookup(
            edges_df, entity_scores_df.toDF("thing", "received"), ["thing"], "inner"
        )
        # Union the state into the aggregation to avoid joining it back afterwards.
        state_df, max_residual = checkpoint_with_metrics(
            state_df.unionByName(messages_df.drop("thing"), allowMissingColumns=True)
            .groupBy("member")
            .agg(*state_aggs, F.sum("received").alias("received"))
            .withColumn("residual", expr("(own + received) / weight - value"))
            .withColumns({"value": col("value") + delta, "last_move": delta})
            .drop("received"),
            expr("coalesce(max(abs(residual)), 0)"),
        )
        # The plain update at least halves the error, so the error is at most twice the residual.
        if 2 * max_residual <= tolerance:
            return scores.table
