"""Parser for the vocabulary and options in a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from fraudprep.errors import InputError

# Field numbers and enum values from the public protobuf schema, sentencepiece_model.proto.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
UNKNOWN_SURFACE = 44
END_PIECE = 47
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
TRIMS_SPACES = 4
ESCAPES_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2

SPACE_SYMBOL = "▁"


class SentencePieceModel(NamedTuple):
    """Pieces, scores and piece types, indexed by token id.

    In ``pieces``, ``SPACE_SYMBOL`` is replaced with a plain space.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_dummy_prefix: bool
    unknown_surface: str
    end_id: int | None


def parse_sentencepiece_model(content: bytes) -> SentencePieceModel:
    """Parse a serialized model, rejecting options that would silently change the token ids."""
    fields = list(_fields(content))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(spec, b"")))
        for spec in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    piece_types = [entry.get(PIECE_KIND, NORMAL) for entry in entries]
    unsupported_options = {
        "is not of the merge (BPE) type": trainer.get(MODEL_TYPE) != BPE_MODEL_TYPE,
        "rewrites characters": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "drops extra spaces": normalizer.get(TRIMS_SPACES, True),
        "leaves spaces unescaped": not normalizer.get(ESCAPES_SPACES, True),
        "puts spaces after words": trainer.get(SPACE_AS_SUFFIX),
        "has user-defined or unused pieces": set(piece_types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if reasons := [
        reason for reason, applies in unsupported_options.items() if applies
    ]:
        raise InputError(f"unsupported SentencePiece model: it {' and '.join(reasons)}")
    pieces = [
        entry[PIECE_TEXT].decode().replace(SPACE_SYMBOL, " ") for entry in entries
    ]
    eos_piece = trainer.get(END_PIECE, b"</s>").decode()
    return SentencePieceModel(
        pieces=pieces,
        scores=[
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ],
        kinds=piece_types,
        adds_dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        end_id=pieces.index(eos_piece) if eos_piece in pieces else None,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an int for varints, otherwise raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
