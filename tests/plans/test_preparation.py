"""End-to-end tests of the preparation job. The CSV exports and corrupt records are synthetic."""

import csv
import random
import shutil
from ipaddress import IPv4Address
from pathlib import Path

import pytest

from fraudprep import cli
from fraudprep.plans.workspace import Workspace
from fraudprep.schemas import CARD_FEATURES, RAW_RANGES
from tests.support.frames import collect_tuples

EXPECTED_SUMMARY = [
    ("credit", "test", 0, 8, 0, 3),
    ("credit", "test", 1, 2, 0, 3),
    ("credit", "train", 0, 32, 0, 3),
    ("credit", "train", 1, 8, 24, 3),
    ("fraud", "test", 0, 18, 0, 12),
    ("fraud", "test", 1, 2, 0, 12),
    ("fraud", "train", 0, 72, 0, 12),
    ("fraud", "train", 1, 8, 64, 12),
]


def make_purchase(index):
    return {
        "user_id": index % 70,
        "signup_time": "2024-01-01 00:00:00",
        "purchase_time": f"2024-02-{1 + index % 28:02} {index % 24:02}:00:00",
        "purchase_value": 10 + index,
        "device_id": f"D{index % 80}",
        "source": "SEO",
        "browser": "Opera",
        "sex": "FM"[index % 2],
        "age": 30,
        "ip_address": int(IPv4Address("1.0.0.0")) + index + 0.75,
        "class": int(index % 10 == 0),
        "order.note": f'gift, "no. {index}"',
    }


def test_card_columns_become_features_regardless_of_name(spark, tmp_path):
    feature_cols = [*CARD_FEATURES, "v29", "label", "a.b"]
    rng = random.Random(2)
    rows = [[n, int(n < 10), *(rng.random() for _ in feature_cols)] for n in range(40)]
    with open(tmp_path / "cards.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["txn_id", "Class", *feature_cols], *rows])
    cli.main(
        ["prepare-cards", f"--cards={tmp_path}/cards.csv", f"--output={tmp_path}/out"]
    )
    bundle = Workspace(spark, f"{tmp_path}/out").bundle("credit")
    assert bundle.encoder("credit").numeric == feature_cols
    assert {len(row.features) for row in bundle.samples().collect()} == {33}
