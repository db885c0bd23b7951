"""Parse raw chat transcripts into role-labelled turns and render them with one chat template.

A hidden Markov model has two states per role: a line either starts a turn or continues one.
Viterbi decoding finds the most likely states given each line's marker, length and end punctuation.
This recovers the role when a speaker has a personal name or no marker at all, and keeps a line
such as ``Note: ...`` or a quoted ``User: ...`` inside its turn.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    regexp_replace,
    transform,
)

from fraudprep.llm import transcript_lines as features
from fraudprep.llm.texts import apply_per_row, sanitized_text, with_struct_fields
from fraudprep.llm.transcript_lines import ASSISTANT, ROLES, USER, observe, split_lines

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State n starts a turn of role n, and state len(ROLES) + n continues it. The count matrix has one
# row per state plus one for the start. Its columns are the next states, then each feature's values.
_NUM_STATES = 2 * len(ROLES)
_COLUMN_OFFSETS = np.cumsum([0, _NUM_STATES, *features.FEATURE_SIZES])
# Prior weights for the next turn's role: one row per current role, plus one for the start.
_ROLE_TRANSITION_PRIOR = (
    (1, 30, 3, 0.1),
    (0.5, 2, 30, 0.5),
    (0.5, 30, 2, 3),
    (0.1, 2, 30, 3),
    (8, 30, 3, 0.1),
)
_PRIOR_LINES = 100


@dataclass(frozen=True)
class TranscriptModel:
    """An HMM defined by transition and emission counts. An unfitted model uses only the prior."""

    counts: np.ndarray | int = 0

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "TranscriptModel":
        """Fit the model by counting transitions and emissions in ``text`` and ``line_roles``.

        ``line_roles`` has one entry per line: the role whose turn starts there, or null. Lines
        before the first role and turns with a role not in ``ROLES`` are ignored.
        """
        training_df = labelled_df.select(sanitized_text().alias("text"), "line_roles")
        partial_counts_df = training_df.mapInArrow(
            _count_line_features, "cell long, count long"
        )
        counts = np.zeros((_NUM_STATES + 1, _COLUMN_OFFSETS[-1]))
        for cell, count in partial_counts_df.groupBy("cell").sum("count").collect():
            counts.flat[cell] = count
        return cls(counts)

    def parse(self, transcripts: DataFrame) -> DataFrame:
        """Add ``turns`` (``role``, verbatim ``speaker`` and ``content``) and ``rendered`` columns.

        Only markers and the blank lines around a turn are dropped. A null or blank transcript has
        no turns and renders as an empty string. Ties between states are broken by ``ROLES`` order.
        """
        tables = np.split(
            _build_prior_counts() + self.counts, _COLUMN_OFFSETS[1:-1], axis=1
        )
        with np.errstate(divide="ignore"):
            log_probs = np.hstack(
                [np.log(table / table.sum(axis=1, keepdims=True)) for table in tables]
            )
        schema_ddl = (
            "turns array<struct<role: string, speaker: string, content: string>>"
        )
        turns = apply_per_row(
            lambda text: (_parse_turns(text, log_probs),), schema_ddl, sanitized_text()
        )
        return with_struct_fields(transcripts, turns).withColumn(
            "rendered", render_turns(col("turns"))
        )


def render_turns(turns: Column) -> Column:
    """Render an array of turns with ``role`` and ``content`` in the ChatML template.

    ChatML special tokens in the content are escaped with a space, so text cannot inject a turn.
    """

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn["content"], r"<\|(?=im_(start|end)\|>)", "< |")
        parts = lit(TURN_START), turn["role"], lit("\n"), content, lit(f"{TURN_END}\n")
        return concat_ws("", *parts)

    return array_join(transform(turns, render_turn), "")


def viterbi(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence.

    All inputs are log probabilities, and ``emissions`` has one row per step.
    """
    scores = start + emissions[0]
    backpointers = np.zeros(emissions.shape, np.uint8)
    for step in range(1, len(emissions)):
        path_scores = scores[:, None] + transitions
        backpointers[step], scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + emissions[step],
        )
    states = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1]:
        states.append(int(prev_states[states[-1]]))
    return states[::-1]


def _parse_turns(transcript: str, log_probs: np.ndarray) -> list[tuple]:
    lines = split_lines(transcript)
    observations = observe(lines)
    if not observations:
        return []
    feature_indices = (
        np.array([line.features for line in observations]) + _COLUMN_OFFSETS[1:-1]
    )
    emissions = log_probs[:_NUM_STATES].T[feature_indices].sum(axis=1)
    states = viterbi(
        log_probs[_NUM_STATES, :_NUM_STATES],
        log_probs[:_NUM_STATES, :_NUM_STATES],
        emissions,
    )
    turn_starts = [
        (line, ROLES[state])
        for line, state in zip(observations, states)
        if state < len(ROLES)
    ]
    turn_ends = [line.number for line, _ in turn_starts[1:]] + [len(lines)]
    return [
        (
            role,
            line.speaker,
            "\n".join([line.body, *lines[line.number + 1 : end]]).strip("\n"),
        )
        for (line, role), end in zip(turn_starts, turn_ends)
    ]


def _count_line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_NUM_STATES + 1, _COLUMN_OFFSETS[-1]), np.int64)
    for batch in batches:
        for text, line_roles in zip(*batch.columns):
            role_by_line = dict(enumerate(line_roles.as_py() or ()))
            prev_state = _NUM_STATES
            for line in observe(split_lines(text.as_py())):
                role = role_by_line.get(line.number)
                if role in ROLES:
                    state = ROLES.index(role)
                elif role is None and prev_state != _NUM_STATES:
                    state = len(ROLES) + prev_state % len(ROLES)
                else:
                    prev_state = _NUM_STATES
                    continue
                counts[prev_state, state] += 1
                counts[state, _COLUMN_OFFSETS[1:-1] + line.features] += 1
                prev_state = state
    yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})


def _build_prior_counts() -> np.ndarray:
    """Build the prior's pseudo-counts.

    The prior expects roles to alternate, a marker to start a turn of its role, and other lines to
    continue the current turn.
    """
    roles = np.arange(len(ROLES))
    opening_states = roles
    continuing_states = roles + len(ROLES)
    transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    transitions[:, opening_states] = np.array(_ROLE_TRANSITION_PRIOR)[
        [*roles, *roles, -1]
    ]
    transitions[opening_states, continuing_states] = transitions[
        continuing_states, continuing_states
    ] = 40

    marker_counts = np.full((_NUM_STATES + 1, features.FEATURE_SIZES[0]), 0.001)
    marker_counts[opening_states, roles] = _PRIOR_LINES
    marker_counts[
        [USER, ASSISTANT], [features.FIRST_SPEAKER, features.SECOND_SPEAKER]
    ] = 20
    marker_counts[opening_states, features.PARAGRAPH_START] = 20
    marker_counts[continuing_states, features.NO_MARKER] = _PRIOR_LINES
    marker_counts[continuing_states, features.INSIDE_PARAGRAPH] = 20
    for marker_feature in (
        features.OTHER_LABEL,
        features.QUOTED_MARKER,
        features.PARAGRAPH_START,
    ):
        marker_counts[continuing_states, marker_feature] = 5
    return np.hstack(
        [
            transitions,
            marker_counts,
            np.full((_NUM_STATES + 1, sum(features.FEATURE_SIZES[1:])), 10),
        ]
    )
