"""Detect and redact credentials in text.

Three regex-only detectors report likely secrets. In addition, candidate base64 strings, hex
strings, ASCII-armored blocks and dot-separated tokens are decoded, and reported only if they pass
structural validation.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fraudprep.llm.key_formats import (
    decode_base64,
    detect_private_key_format,
    count_token_parts,
)
from fraudprep.llm.texts import (
    merge_spans,
    per_slice,
    sanitized_text,
    with_struct_fields,
    replace_text,
)

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_VALUE_LENGTH = 8
# Config files often contain a base64-encoded key file, which itself contains base64.
MAX_ENCODING_DEPTH = 2

_ASSIGNMENT_PREFIX = r"""(password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT = re.compile(
    _ASSIGNMENT_PREFIX + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_LOWER_HEX = re.compile(r"[0-9a-f]{32,}")

_LINE_END = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_ARMOR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!-))*+)-----END \1-----"
)
_CIPHER_HEADER = re.compile(r"DEK-Info: *[\w-]+,((?:[0-9A-F]{16}){1,2})$")
_BASE64_LINES = re.compile(
    rf"[\w+/-]{{40,}}+(?:{_LINE_END}[\w+/-]{{40,}}+)*+(?:{_LINE_END}[\w+/-]++)?={{0,2}}",
    re.A,
)
_BASE64_LINE = re.compile(rf"(?:{_LINE_END})?([\w+/=-]+)", re.A)
_HEX_BYTES = re.compile(r"[0-9A-Fa-f]{2}(?::?[0-9A-Fa-f]{2}){31,}+")
_TOKEN = re.compile(r"(?<![\w-])e[wy][\w-]{10,}+(?:\.[\w-]*+){2,4}", re.A)

# Every finding contains a match for this pattern, so a linear-time prefilter can skip most texts.
_PREFILTER_PATTERN = rf"(?i:{_ASSIGNMENT_PREFIX})|AKIA|-----BEGIN|[\w+/.:-]{{32}}"


class Finding(NamedTuple):
    """A detected secret spanning the code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column of :func:`find_secrets` results, empty for null or empty text."""

    def scan_slice(texts: pa.Array) -> list:
        return [
            [find_secrets(text) if text else [] for text in _prefilter_texts(texts)]
        ]

    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_struct_fields(docs, per_slice(scan_slice, schema, sanitized_text()))


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder`` and update ``n_chars`` if present.

    Overlapping findings are merged into one replacement. No rows or columns are added or dropped.
    Null texts and texts without findings are unchanged.
    """

    def redact(text: str) -> str:
        spans = merge_spans((start, end) for _, start, end in find_secrets(text))
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        return placeholder.join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def redact_slice(texts: pa.Array) -> list:
        return [[text and redact(text) for text in _prefilter_texts(texts)]]

    redacted = per_slice(redact_slice, "text string", sanitized_text())
    return replace_text(docs, coalesce(redacted["text"], "text"))


def find_secrets(text: str) -> list[Finding]:
    """Return all findings sorted by start offset.

    Ties follow the order of ``PATTERN_KINDS``, with structurally validated findings last.
    """
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH
    )
    matches_by_kind = assignments, _ACCESS_KEY.finditer(text), _LOWER_HEX.finditer(text)
    regex_findings = [
        Finding(kind, *m.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for m in matches
    ]
    return sorted(
        regex_findings + _find_validated_secrets(text, MAX_ENCODING_DEPTH),
        key=lambda finding: finding.start,
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, with None in place of those that cannot contain a finding."""
    # Avoid Arrow's if_else: with a null scalar, it reads the wrong bytes of a sliced array.
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_validated_secrets(text: str, max_depth: int) -> list[Finding]:
    """Return structurally valid keys and tokens, excluding those nested inside another finding."""
    findings = [
        *_find_armored_keys(text),
        *_find_base64_secrets(text, max_depth),
        *_find_hex_secrets(text, max_depth),
        *_find_tokens(text),
    ]
    outermost = []
    for finding in sorted(findings, key=lambda x: (x.start, -x.end)):
        if not outermost or finding.end > outermost[-1].end:
            outermost.append(finding)
    return outermost


def _detect_decoded_secret_kind(data: bytes, max_depth: int) -> str | None:
    if kind := detect_private_key_format(data):
        return kind
    nested_findings = (
        _find_validated_secrets(data.decode("latin-1"), max_depth - 1)
        if max_depth
        else []
    )
    return nested_findings[0].kind if nested_findings else None


def _find_armored_keys(text: str) -> Iterator[Finding]:
    for block in _ARMOR.finditer(text):
        lines = [line.strip() for line in re.split(_LINE_END, block[2])]
        # Skip header lines (which contain a colon) and the checksum ("=" plus four characters).
        body_lines = (
            line
            for line in lines
            if ":" not in line and not re.fullmatch("=.{4}", line)
        )
        data = decode_base64(re.sub(r"\s", "", "".join(body_lines)))
        cipher_header = next(filter(None, map(_CIPHER_HEADER.match, lines)), None)
        # An encrypted body can only be validated by length, which must be a multiple of the IV size.
        if cipher_header and data and len(data) % (len(cipher_header[1]) // 2) == 0:
            yield Finding("encrypted_key", *block.span())
        elif kind := detect_private_key_format(data):
            yield Finding(kind, *block.span())


def _find_base64_secrets(text: str, max_depth: int) -> Iterator[Finding]:
    def validate(lines: list[re.Match]) -> Finding | None:
        kind = _detect_decoded_secret_kind(
            decode_base64("".join(line[1] for line in lines)), max_depth
        )
        return Finding(kind, lines[0].start(1), lines[-1].end(1)) if kind else None

    for match in _BASE64_LINES.finditer(text):
        lines = list(_BASE64_LINE.finditer(text, *match.span()))
        # The last line may be an unrelated trailing word, or each line may be a separate value.
        if finding := validate(lines) or validate(lines[:-1]):
            yield finding
        elif len(lines) > 1:
            yield from filter(None, (validate([line]) for line in lines))


def _find_hex_secrets(text: str, max_depth: int) -> Iterator[Finding]:
    for match in _HEX_BYTES.finditer(text):
        if kind := _detect_decoded_secret_kind(
            bytes.fromhex(match[0].replace(":", "")), max_depth
        ):
            yield Finding(kind, *match.span())


def _find_tokens(text: str) -> Iterator[Finding]:
    for match in _TOKEN.finditer(text):
        parts = match[0].split(".")
        if n_parts := count_token_parts(parts):
            kind = "signed_token" if n_parts == 3 else "encrypted_token"
            yield Finding(
                kind, match.start(), match.start() + len(".".join(parts[:n_parts]))
            )
