"""Tests for secret scanning. All keys, tokens and passwords are synthetic, built from random bytes."""

import base64
import hashlib
import json
import random
import re

import pytest

from fraudprep.llm import queries
from fraudprep.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from fraudprep.llm.texts import SLICE_BYTES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    saved,
    table,
    with_conflicting_columns,
)

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_pem(label, data, headers=""):
    body = base64.encodebytes(data).decode()
    return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"


def encode_jose_token(header, *parts):
    parts = json.dumps(header).encode(), *parts
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_algorithm_identifier(oid_suffix):
    return encode_der(
        0x30, encode_der(6, bytes.fromhex("2a864886f70d01" + oid_suffix)), encode_der(5)
    )


RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(8))
)
DSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(20)) for _ in range(5))
)
EC = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PKCS8 = encode_der(
    0x30, encode_der(2, b"\0"), encode_algorithm_identifier("0101"), encode_der(4, RSA)
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), b"1" * 64)
)
PGP = b"\xc5\x38\x04" + random_bytes(4) + b"\x16" + random_bytes(50) + b"\xb4\x04name"
PEM_ENCRYPTION_HEADERS = (
    f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
)

VALID_SECRETS = [
    ("rsa_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("rsa_key", base64.encodebytes(RSA).decode().strip()),
    ("dsa_key", DSA.hex(":")),
    ("ec_key", EC.hex().upper()),
    ("ec_key", encode_base64(encode_pem("EC PRIVATE KEY", EC).encode())),
    ("pkcs8_key", encode_base64(PKCS8)),
    ("pkcs8_key", encode_pem("PRIVATE KEY", PKCS8).replace("\n", "\\n")),
    (
        "encrypted_key",
        encode_base64(
            encode_der(
                0x30,
                encode_algorithm_identifier("050d"),
                encode_der(4, random_bytes(64)),
            )
        ),
    ),
    (
        "encrypted_key",
        encode_pem("RSA PRIVATE KEY", random_bytes(320), PEM_ENCRYPTION_HEADERS),
    ),
    (
        "pkcs12_store",
        encode_base64(
            encode_der(
                0x30,
                encode_der(2, b"\3"),
                encode_algorithm_identifier("0701"),
                encode_der(4, random_bytes(40)),
            )
        ),
    ),
    ("openssh_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
    ("pgp_key", encode_pem("PGP PRIVATE KEY BLOCK", PGP, "Version: 1\n\n")),
    (
        "json_web_key",
        encode_base64(
            json.dumps({"kty": "oct", "k": encode_base64(random_bytes(32))}).encode()
        ),
    ),
    (
        "signed_token",
        encode_jose_token({"alg": "HS256"}, b'{"sub":"1"}', random_bytes(32)),
    ),
    (
        "encrypted_token",
        encode_jose_token(
            {"alg": "dir", "enc": "A128GCM"}, b"", b"iv", b"x", random_bytes(16)
        ),
    ),
]
NON_SECRETS = [
    encode_base64(random_bytes(300)),
    encode_base64(RSA[:-1]),
    encode_base64(RSA[:5] + b"\x09" + RSA[6:]),
    encode_pem("RSA PRIVATE KEY", b"put your own key here, and keep it safe"),
    encode_pem("RSA PRIVATE KEY", random_bytes(321), PEM_ENCRYPTION_HEADERS),
    encode_pem(
        "PUBLIC KEY",
        encode_der(
            0x30, encode_algorithm_identifier("0101"), encode_der(3, random_bytes(64))
        ),
    ),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH[:-3]),
    encode_jose_token({"alg": "HS256"}, b"{}", random_bytes(31)),
    encode_jose_token({"alg": "none"}, b"{}", b""),
    encode_jose_token({"page": "twelve"}, b"{}", random_bytes(32)),
    encode_base64(b'{"a":' * 5000),
]


@pytest.mark.parametrize(
    ("kind", "secret"), VALID_SECRETS, ids=[kind for kind, _ in VALID_SECRETS]
)
def test_reports_valid_secret_with_exact_span(kind, secret):
    assert find_secrets(f"😀 see {secret}\nthanks.") == [(kind, 6, 6 + len(secret))]


@pytest.mark.parametrize("text", NON_SECRETS, ids=range(len(NON_SECRETS)))
def test_ignores_candidates_that_fail_validation(text):
    assert find_secrets(text) == []


def find_reference_spans(text):
    keyword_pattern = r"(?ai:(password|passwd|secret|token|api_?key))"
    rules = (
        (keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    )
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [
        f"{PATTERN_KINDS[rule_index]}:{start}:{end}"
        for start, rule_index, end in matches
    ]


def test_job_reports_regex_matches_and_validated_secrets(spark, tmp_path, documents):
    fragments = [
        "token",
        "ſecret",
        "API_KEY",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCD12",
        "0f" * 8,
        *"é😀 ",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(500)
    ]
    texts += [secret for _, secret in VALID_SECRETS] + EDGE_CASE_TEXTS
    texts += [row["text"] for row in documents.values()]
    input_dir = saved(spark, tmp_path, "documents", enumerate(texts))
    for text, row in zip(
        texts, collect_sorted(queries.secret_spans(spark, input_dir)), strict=True
    ):
        spans = find_reference_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        ]
        assert list(row[1:5]) == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert row.spans == ",".join(
            ":".join(map(str, finding)) for finding in find_secrets(text or "")
        )


def test_redaction_changes_only_secrets(spark):
    rows = [
        (1, f"a token={'0f' * 20} b"),
        (None, "clean"),
        (None, "clean"),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, rows).selectExpr("*", "0L AS n_chars"), "secrets"
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert sorted(map(tuple, redacted_df.collect()), key=str) == [
        (1, "a [REDACTED] b", 14, "mine"),
        (2, None, None, "mine"),
        (3, "", 0, "mine"),
        *[(None, "clean", 5, "mine")] * 2,
    ]
    assert [row.secrets for row in scan_secrets(redacted_df).collect()] == [[]] * 5
    assert redact_secrets(create_docs(spark, [])).collect() == []


def test_job_finds_regex_matches_in_rows_after_oversized_text(spark, tmp_path):
    secrets = f"Token: abcdefgh AKIA{'B' * 16} {'0f' * 16}"
    texts = ["a " * SLICE_BYTES, *(f"{'x ' * n}{secrets}" for n in range(20))]
    docs = create_docs(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.secret_spans(spark, str(tmp_path)))
    assert [row[1:4] for row in rows] == [(0, 0, 0), *[(1, 1, 1)] * 20]
    digests = [
        hashlib.sha256(",".join(find_reference_spans(text)).encode()).hexdigest()
        for text in texts
    ]
    assert [row.base_sha256 for row in rows] == digests
