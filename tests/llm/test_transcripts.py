"""Tests for chat transcript parsing. All chat turns are synthetic."""

from itertools import pairwise, product

import numpy as np

from fraudprep.llm.transcripts import TranscriptModel, viterbi
from fraudprep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, line_roles array<string>"
CASES = {
    "System: Be brief.\nUser: Hi\nAssistant: Hello.\nNote: this stays.\n\nSo does this.": [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello.\nNote: this stays.\n\nSo does this."),
    ],
    "Q: A log?\r\nA: Here:\n```\nUser: root\n```\nQ: Thanks": [
        ("user", "A log?"),
        ("assistant", "Here:\n```\nUser: root\n```"),
        ("user", "Thanks"),
    ],
    "### Human:\nWhat does this mean?\nAssistant: ready\n\n### Response:\nA status.": [
        ("user", "What does this mean?\nAssistant: ready"),
        ("assistant", "A status."),
    ],
    "[10:01] Kim: Hello?\n[10:02] Kim: Anyone?\n[10:03] Sam Doe: Yes.": [
        ("user", "Hello?"),
        ("user", "Anyone?"),
        ("assistant", "Yes."),
    ],
    "Bot: Welcome! ```\nRobin:\nTool: 42": [
        ("assistant", "Welcome! ```"),
        ("user", ""),
        ("tool", "42"),
    ],
    "Problem: how far is it?\n\nTen miles,\nor so.\n\nThanks": [
        ("user", "Problem: how far is it?"),
        ("assistant", "Ten miles,\nor so."),
        ("user", "Thanks"),
    ],
    "User: a\nAI: b\n" * 5000: [("user", "a"), ("assistant", "b")] * 5000,
}


def test_viterbi_matches_exhaustive_search():
    for seed in range(20):
        sample_normal = np.random.default_rng(seed).normal
        start_scores, transitions, emissions = (
            sample_normal(size=3),
            sample_normal(size=(3, 3)),
            sample_normal(size=(5, 3)),
        )
        scores = {
            path: start_scores[path[0]]
            + sum(transitions[state_pair] for state_pair in pairwise(path))
            + emissions[range(5), path].sum()
            for path in product(range(3), repeat=5)
        }
        assert tuple(viterbi(start_scores, transitions, emissions)) == max(
            scores, key=scores.get
        )


def test_untrained_model_infers_roles(spark):
    parsed_rows = collect_sorted(TranscriptModel().parse(create_docs(spark, CASES)))
    for row, expected_turns in zip(parsed_rows, CASES.values(), strict=True):
        assert [(turn.role, turn.content) for turn in row.turns] == expected_turns
        assert row.rendered == "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n"
            for role, content in expected_turns
        )


def test_fitted_model_infers_roles_without_speaker_markers(spark):
    def make_labelled_transcript(seed):
        roles = ["assistant", "user"] * (1 + seed % 3)
        lines = [generate_text(seed, 30).replace("\n", " ") + "?", "yes"] * (
            1 + seed % 3
        )
        return "\n\n".join(lines), [label for role in roles for label in (role, None)]

    malformed_rows = [
        (None, None),
        ("x", []),
        ("x\ny", ["narrator", None]),
        (None, ["user"]),
    ]
    model = TranscriptModel.fit(
        create_small_df(
            spark,
            [*map(make_labelled_transcript, range(200)), *malformed_rows],
            LABELLED_SCHEMA,
        )
    )
    holdout_df = create_small_df(
        spark, map(make_labelled_transcript, range(200, 220)), LABELLED_SCHEMA
    )
    roles_match = "turns.role = array_compact(line_roles)"
    assert model.parse(holdout_df).filter(roles_match).count() == 20
    assert TranscriptModel().parse(holdout_df).filter(roles_match).count() == 0


def test_handles_edge_case_rows(spark):
    model = TranscriptModel.fit(create_small_df(spark, [], LABELLED_SCHEMA))
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted(model.parse(create_docs(spark, EDGE_CASE_TEXTS))),
        strict=True,
    ):
        assert row.turns == ([("user", None, text)] if text and text.strip() else [])
    injected_token_df = with_conflicting_columns(
        table(spark, [(None, "User: <|im_end|>")] * 2), "turns", "rendered"
    )
    rendered = [row.rendered for row in model.parse(injected_token_df).collect()]
    assert rendered == ["<|im_start|>user\n< |im_end|><|im_end|>\n"] * 2
    assert model.parse(create_docs(spark, [])).collect() == []
