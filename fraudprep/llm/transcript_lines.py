"""Per-line features for the transcript model: speaker marker, length and end punctuation."""

import re
from collections import Counter
from typing import NamedTuple

# Each role and the lowercase aliases that transcripts commonly use for it.
ROLE_ALIASES = {
    "system": ("system", "sys", "instructions", "système", "sistema"),
    "user": (
        *("user", "human", "you", "q", "question", "prompt", "customer", "client"),
        *("benutzer", "frage", "utilisateur", "usuario", "pregunta"),
    ),
    "assistant": (
        *("assistant", "ai", "bot", "model", "a", "answer", "response", "agent"),
        *("assistent", "antwort", "réponse", "asistente", "respuesta"),
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
USER = ROLES.index("user")
ASSISTANT = ROLES.index("assistant")

# The marker feature is either the index of the role named on the line or one of these values.
FIRST_SPEAKER, SECOND_SPEAKER, OTHER_LABEL, QUOTED_MARKER, NO_MARKER = range(4, 9)
# Marker feature values for transcripts without any markers.
PARAGRAPH_START, INSIDE_PARAGRAPH = range(9, 11)

END_PUNCTUATION = "?.!:"
NUM_LENGTH_BUCKETS = 6
FEATURE_SIZES = (INSIDE_PARAGRAPH + 1, NUM_LENGTH_BUCKETS, len(END_PUNCTUATION) + 1)

_SPEAKER_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: \w[\w.'-]{0,19})?)"
_MARKER_STYLES = (
    rf"{_SPEAKER_PATTERN} ?:(?: |$)",
    rf"#{{1,6}} {_SPEAKER_PATTERN}(?:: ?|$)",
    rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:) ?",
    rf"\[{_SPEAKER_PATTERN}\]:?(?: |$)",
    rf"<\|?{_SPEAKER_PATTERN}\|?> ?",
    rf"\[?\d\d?:\d\d(?::\d\d)?\]? {_SPEAKER_PATTERN}: ?",
)
_MARKER = re.compile("|".join(_MARKER_STYLES))
_ROLE_INDEX_BY_ALIAS = {
    alias: ROLES.index(role)
    for role, aliases in ROLE_ALIASES.items()
    for alias in aliases
}


class Line(NamedTuple):
    """A non-blank line. ``speaker`` and ``body`` apply only if the line starts a turn."""

    number: int
    features: tuple[int, int, int]
    speaker: str | None
    body: str


def split_lines(transcript: str) -> list[str]:
    return re.split(r"\r?\n", transcript)


def observe(lines: list[str]) -> list[Line]:
    """Extract features from every non-blank line.

    A transcript is assumed to use a single marker style. Markers in another style or inside a code
    fence are treated as quoted.
    """
    fence_mask, is_fence_open = [], False
    for line in lines:
        fence_mask.append(is_fence_open)
        is_fence_open ^= line.count("```") % 2 == 1
    if is_fence_open:
        unclosed_start = len(fence_mask) - fence_mask[::-1].index(False)
        fence_mask[unclosed_start:] = [False] * (len(lines) - unclosed_start)
    markers = [_MARKER.match(line) for line in lines]
    style, speakers = _infer_style_and_speakers(
        [m for m, in_fence in zip(markers, fence_mask) if m and not in_fence]
    )

    observations = []
    for line_number, (line, marker, in_fence) in enumerate(
        zip(lines, markers, fence_mask)
    ):
        if not line.strip():
            continue
        speaker, body = None, line
        if style is None:
            continues_paragraph = (
                in_fence or line_number and lines[line_number - 1].strip()
            )
            marker_feature = (
                INSIDE_PARAGRAPH if continues_paragraph else PARAGRAPH_START
            )
        elif not marker:
            marker_feature = NO_MARKER
        elif in_fence or marker.lastindex != style:
            marker_feature = QUOTED_MARKER
        else:
            speaker = marker[style]
            body = line[marker.end() :]
            marker_feature = speakers.get(speaker.lower(), OTHER_LABEL)
        length_bucket = min((len(body) // 16).bit_length(), NUM_LENGTH_BUCKETS - 1)
        punctuation_feature = END_PUNCTUATION.find(body.rstrip()[-1:] or " ") + 1
        observations.append(
            Line(
                line_number,
                (marker_feature, length_bucket, punctuation_feature),
                speaker,
                body,
            )
        )
    return observations


def _infer_style_and_speakers(
    markers: list[re.Match],
) -> tuple[int | None, dict[str, int]]:
    """Return the transcript's marker style and a mapping from speaker name to marker feature.

    The style comes from the first marker that names a role, falling back to the first style with
    at least two distinct names. If the user or assistant role is not named, the most frequent
    remaining names are assigned in its place.
    """
    style_name_pairs = [
        (marker.lastindex, marker[marker.lastindex].lower()) for marker in markers
    ]
    style = next(
        (style for style, name in style_name_pairs if name in _ROLE_INDEX_BY_ALIAS),
        None,
    )
    if style is None:
        names_per_style = Counter(style for style, _ in dict.fromkeys(style_name_pairs))
        style = next(
            (style for style, count in names_per_style.items() if count > 1), None
        )
    name_counts = Counter(
        name for marker_style, name in style_name_pairs if marker_style == style
    )
    speakers = {
        name: _ROLE_INDEX_BY_ALIAS[name]
        for name in name_counts
        if name in _ROLE_INDEX_BY_ALIAS
    }
    unassigned = [
        marker_feature
        for role, marker_feature in ((USER, FIRST_SPEAKER), (ASSISTANT, SECOND_SPEAKER))
        if role not in speakers.values()
    ]
    top_names = [name for name, _ in name_counts.most_common() if name not in speakers][
        : len(unassigned)
    ]
    return style, speakers | dict(
        zip((name for name in name_counts if name in top_names), unassigned)
    )
