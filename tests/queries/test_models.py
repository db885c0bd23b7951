"""Tests that evaluate the baseline models on held-out data."""

import numpy as np
import pyarrow.compute as pc
import pytest

from fraudprep.queries import streams, training
from fraudprep.queries.encoding_sql import SCALED_CARDS
from fraudprep.queries.streams_sql import FEATURED_MESSAGES
from fraudprep.schemas import FRAUD
from tests.support import brute_force
from tests.support.tables import assert_same_rows

TRAINING_SETS = {
    "fraud": training.purchase_training_set,
    "credit": training.card_training_set,
}


def held_out(table):
    return table.filter(pc.field("split") == "test").to_pylist()


@pytest.mark.parametrize("query", [streams.stream_score_feed])
def test_feed_scores_cover_complete_messages_and_meet_min_auc(tables, result):
    expected = tables.sql(f"""SELECT message_id, txn_id, class AS label,
            {" + ".join(FRAUD.numeric)} IS NOT NULL AS scored
        FROM ({FEATURED_MESSAGES})""")
    assert_same_rows(result.drop(["score"]), expected)
    assert result["score"].is_valid().equals(result["scored"])
    assert brute_force.roc_auc(result.filter(pc.field("scored")).to_pylist()) >= 0.65
