"""Tests that sliced windows match standard window results without partition skew."""

import random

import pytest

from fraudprep.operators.key_windows import (
    KeyWindow,
    max_aggregate,
    row_count,
    min_aggregate,
    total,
    with_key_windows,
    with_running_aggregates,
)
from fraudprep.sources.tables import create_small_df
from tests.support.frames import largest_partition_share, collect_tuples

SCHEMA = "id bigint, time int, owner string, shop int, amount int"
WINDOWS = (
    KeyWindow(
        "owner",
        before={"spent": total("amount"), "previous": max_aggregate("time")},
        whole={"cheapest": min_aggregate("amount")},
    ),
    KeyWindow("shop", whole={"visits": row_count()}),
)


def make_skewed_rows():
    rng = random.Random(1)
    owners = ["busy"] * 10 + [None] * 5 + ["", *"abcdefghij"]
    amounts = [None, *range(-5, 50)]
    return [
        (key, rng.randrange(30), rng.choice(owners), rng.choice([1, 2, None]), amount)
        for key, amount in enumerate(rng.choices(amounts, k=400))
    ]


def brute_force_windows(rows):
    for key, time, owner, shop, amount in rows:
        spent = previous = cheapest = None
        if owner is not None:
            owner_rows = [row for row in rows if row[2] == owner]
            preceding_rows = [
                row for row in owner_rows if (row[1], row[0]) < (time, key)
            ]
            spent = sum(row[4] or 0 for row in preceding_rows)
            previous = max((row[1] for row in preceding_rows), default=None)
            cheapest = min(
                (row[4] for row in owner_rows if row[4] is not None), default=None
            )
        visits = shop and sum(row[3] == shop for row in rows)
        yield key, time, owner, shop, amount, spent, previous, cheapest, visits


def test_windows_match_brute_force_with_ties_and_nulls(session):
    rows = make_skewed_rows()
    windowed_df = with_key_windows(
        create_small_df(session, rows, SCHEMA), ["time", "id"], *WINDOWS
    )
    assert sorted(collect_tuples(windowed_df)) == list(brute_force_windows(rows))


def test_row_key_deduplicates_rows(session):
    rows = make_skewed_rows()
    duplicated_df = create_small_df(session, rows + rows[::3] + rows[:5] * 40, SCHEMA)
    windowed_df = with_key_windows(
        duplicated_df, ["time", "id"], *WINDOWS, row_key="id"
    )
    assert sorted(collect_tuples(windowed_df)) == list(brute_force_windows(rows))


def test_running_totals_span_entire_table(session):
    running_totals_df = with_running_aggregates(
        session.range(500, 0, -1), ["id"], earlier=total("id")
    )
    assert dict(collect_tuples(running_totals_df)) == {
        n: n * (n - 1) // 2 for n in range(1, 501)
    }


def test_handles_empty_input(session):
    assert with_key_windows(
        create_small_df(session, [], SCHEMA), ["id"], *WINDOWS
    ).isEmpty()


@pytest.mark.parametrize("busy_key", ["0", "NULL"])
def test_hot_key_is_distributed_across_partitions(spread_out, busy_key):
    df = spread_out.range(20_000).selectExpr(
        "id", f"IF(id % 2 = 0, {busy_key}, id) AS owner"
    )
    windowed_df = with_key_windows(
        df, ["id"], KeyWindow("owner", before={"n": row_count()})
    )
    assert largest_partition_share(windowed_df) < 0.12
