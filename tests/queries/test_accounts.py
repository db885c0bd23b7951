"""Tests for account graph reports against pure-Python BFS and fixed-point iteration."""

from collections import defaultdict
from statistics import fmean

import pytest

from fraudprep.queries import accounts
from fraudprep.queries.cleaning_sql import CLEAN_PURCHASES


class Graph:
    def __init__(self, tables):
        rows = tables.sql(CLEAN_PURCHASES).to_pylist()
        self.fraud_share = fmean(row["class"] for row in rows)
        self.labels = defaultdict(list)
        self.things = defaultdict(set)
        self.users = defaultdict(set)
        for row in rows:
            if (user := row["user_id"]) is not None:
                self.labels[user].append(row["class"])
                for identifier in {row["device_id"], row["ip_int"]} - {None}:
                    self.things[user].add(identifier)
                    self.users[identifier].add(user)

    def hops_from(self, source):
        hops, queue, visited = {source: 0}, [source], set()
        for user in queue:
            for identifier in self.things[user] - visited:
                visited.add(identifier)
                discovered = [
                    neighbour
                    for neighbour in self.users[identifier]
                    if neighbour not in hops
                ]
                hops |= dict.fromkeys(discovered, hops[user] + 1)
                queue += discovered
        return hops


def index_by_user(result):
    rows = {row.pop("user_id"): tuple(row.values()) for row in result.to_pylist()}
    assert len(rows) == result.num_rows
    return rows


@pytest.mark.parametrize("query", [accounts.linked_account_rings])
def test_rings_match_connected_components(tables, result):
    graph, expected = Graph(tables), {}
    for user in graph.labels:
        if user not in expected:
            component = graph.hops_from(user)
            labels = [label for member in component for label in graph.labels[member]]
            expected |= dict.fromkeys(
                component, (min(component), len(component), len(labels), sum(labels))
            )
    assert index_by_user(result) == expected


@pytest.mark.parametrize("query", [accounts.hops_to_known_fraud])
def test_finds_nearest_fraud_account_with_ties_to_lowest_id(tables, result):
    graph, nearest = Graph(tables), {}
    for source in (user for user, labels in graph.labels.items() if any(labels)):
        for user, hops in graph.hops_from(source).items():
            nearest[user] = min((hops, source), nearest.get(user, (hops, source)))
    assert index_by_user(result) == {
        user: nearest.get(user, (None, None)) for user in graph.labels
    }


@pytest.mark.parametrize("query", [accounts.propagated_fraud_risk])
def test_propagated_risk_converges_to_fixed_point(tables, result):
    graph = Graph(tables)
    risks = priors = {
        user: (sum(labels) + graph.fraud_share) / (len(labels) + 1)
        for user, labels in graph.labels.items()
    }
    for _ in range(45):
        identifier_risks = {
            identifier: fmean(map(risks.get, users))
            for identifier, users in graph.users.items()
        }
        risks = {
            user: (prior + fmean(map(identifier_risks.get, graph.things[user]))) / 2
            for user, prior in priors.items()
        }
    expected = {
        user: pytest.approx((priors[user], risks[user]), abs=1e-9) for user in priors
    }
    assert index_by_user(result) == expected
