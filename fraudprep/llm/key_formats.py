"""Structural detection of private keys and signed tokens in decoded bytes.

Public keys and certificates are not secrets, so they are not detected. Every parser requires the
nested length fields to add up exactly, which practically rules out false positives on random bytes.
"""

import base64
import json
from collections.abc import Iterator
from contextlib import suppress

# DER tags (ITU-T X.690), and the flag bit for constructed (nested) values.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
MAX_NESTING_DEPTH = 16
# OIDs under 1.2.840.113549.1: PKCS #5 and PKCS #12 password schemes, and PKCS #7 content types.
PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")
PASSWORD_SCHEMES = (PKCS_OID_PREFIX + b"\x05", PKCS_OID_PREFIX + b"\x0c")
CONTENT_TYPES = PKCS_OID_PREFIX + b"\x07"
MIN_KEY_BYTES = 16

OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP secret key packet tag, versions and algorithm ids (RFC 9580).
PGP_SECRET_KEY, PGP_VERSIONS = 5, (4, 5, 6)
PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if it is invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if the whole of ``data`` is a private key, otherwise None."""
    for detector in (
        _detect_der_key,
        _detect_openssh_key,
        _detect_pgp_key,
        _detect_json_key,
    ):
        with suppress(ValueError, IndexError):
            if key_format := detector(data):
                return key_format
    return None


def count_token_parts(parts: list[str]) -> int:
    """Return how many dot-separated parts form a JWT: 3 if signed, 5 if encrypted, otherwise 0."""
    header = _parse_json_object(decode_base64(parts[0]))
    algorithm = header.get("alg")
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return 0
    num_parts = 5 if "enc" in header else 3
    signature = decode_base64(parts[num_parts - 1]) if len(parts) >= num_parts else b""
    # Algorithms with a fixed signature size, in bytes (RFC 7518).
    sizes = {
        "HS256": 32,
        "HS384": 48,
        "HS512": 64,
        "ES256": 64,
        "ES384": 96,
        "ES512": 132,
    }
    return (
        num_parts
        if len(signature) == sizes.get(algorithm, max(len(signature), MIN_KEY_BYTES))
        else 0
    )


def _read_bytes(data: bytes, start: int, size: int) -> tuple[bytes, int]:
    if start + size > len(data):
        raise ValueError("a length reaches past the end")
    return data[start : start + size], start + size


def _parse_der_values(
    data: bytes, depth: int = 0
) -> Iterator[tuple[int, bytes | list]]:
    """Yield ``(tag, content)`` for each DER value, parsing constructed values into nested lists."""
    if depth > MAX_NESTING_DEPTH:
        raise ValueError("nested too deeply")
    offset = 0
    while offset < len(data):
        (tag, size), offset = _read_bytes(data, offset, 2)
        if size >= 0x80:
            size_bytes, offset = _read_bytes(data, offset, size - 0x80)
            size = int.from_bytes(size_bytes)
        content, offset = _read_bytes(data, offset, size)
        yield tag, (
            list(_parse_der_values(content, depth + 1))
            if tag & CONSTRUCTED
            else content
        )


def _detect_der_key(data: bytes) -> str | None:
    if data[0] != SEQUENCE:
        return None
    ((_, fields),) = _parse_der_values(data)
    tags, values = zip(*fields)
    version = int.from_bytes(values[0]) if tags[0] == INTEGER else None
    if version in (0, 1) and tags[:9] == (INTEGER,) * 9:
        return "rsa_key"
    if version == 0 and tags == (INTEGER,) * 6:
        return "dsa_key"
    if version == 1 and tags[1] == OCTETS and len(values[1]) >= MIN_KEY_BYTES:
        return "ec_key"
    if (
        version in (0, 1)
        and tags[1:3] == (SEQUENCE, OCTETS)
        and _get_leading_oid(values[1])
    ):
        return "pkcs8_key"
    if tags == (SEQUENCE, OCTETS) and _get_leading_oid(values[0]).startswith(
        PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    if (
        version == 3
        and tags[1] == SEQUENCE
        and _get_leading_oid(values[1]).startswith(CONTENT_TYPES)
    ):
        return "pkcs12_store"
    return None


def _get_leading_oid(sequence: list) -> bytes:
    tag, content = sequence[0]
    return content if tag == OBJECT_ID else b""


def _read_ssh_strings(data: bytes, offset: int, count: int) -> tuple[list[bytes], int]:
    strings = []
    for _ in range(count):
        size_bytes, offset = _read_bytes(data, offset, 4)
        string, offset = _read_bytes(data, offset, int.from_bytes(size_bytes))
        strings.append(string)
    return strings, offset


def _detect_openssh_key(data: bytes) -> str | None:
    if not data.startswith(OPENSSH_MAGIC):
        return None
    (cipher, _, _), offset = _read_ssh_strings(data, len(OPENSSH_MAGIC), 3)
    key_count, offset = _read_bytes(data, offset, 4)
    (*public_keys, private_section), offset = _read_ssh_strings(
        data, offset, int.from_bytes(key_count) + 1
    )
    # An unencrypted private section starts with two identical check integers.
    has_valid_checkints = (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    is_complete = (
        public_keys and len(private_section) >= MIN_KEY_BYTES and offset == len(data)
    )
    return "openssh_key" if is_complete and has_valid_checkints else None


def _parse_pgp_packets(data: bytes) -> Iterator[tuple[int, bytes]]:
    offset = 0
    while offset < len(data):
        tag_byte = data[offset]
        first_size_byte = data[offset + 1]
        if tag_byte < 0x80:
            raise ValueError("not a packet")
        if tag_byte < 0xC0:
            size_bytes, offset = _read_bytes(data, offset + 1, 1 << (tag_byte & 3))
            size = int.from_bytes(size_bytes)
        elif first_size_byte < 192:
            size, offset = first_size_byte, offset + 2
        elif first_size_byte < 224:
            size = ((first_size_byte - 192) << 8) + data[offset + 2] + 192
            offset = offset + 3
        else:
            size_bytes, offset = _read_bytes(data, offset + 2, 4)
            size = int.from_bytes(size_bytes)
        body, offset = _read_bytes(data, offset, size)
        yield (tag_byte >> 2) & 0x0F if tag_byte < 0xC0 else tag_byte & 0x3F, body


def _detect_pgp_key(data: bytes) -> str | None:
    (tag, body), *_ = _parse_pgp_packets(data)
    is_secret_key = (
        tag == PGP_SECRET_KEY and body[0] in PGP_VERSIONS and body[5] in PGP_ALGORITHMS
    )
    return "pgp_key" if is_secret_key else None


def _detect_json_key(data: bytes) -> str | None:
    jwk = _parse_json_object(data)
    if "kty" in jwk and ("d" in jwk or "k" in jwk):
        return "json_web_key"
    return None


def _parse_json_object(data: bytes) -> dict:
    with suppress(ValueError, RecursionError):
        if data.lstrip().startswith(b"{"):
            return json.loads(data)
    return {}
