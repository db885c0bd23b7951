"""SentencePiece encoding and decoding for merge-type (BPE) models, equal to the library's.

A row of pieces is what merging gives exactly if each adjacent pair, merged afresh from its
characters, gives that pair again. So the encoder never merges a whole word. It takes the longest
piece that an Aho-Corasick automaton finds at its position, checks it against the previous piece,
tries shorter ones, and steps back when none fits. A bitfield of the positions that led nowhere
keeps the search linear in the length of the word.
"""

from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from fraudprep.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    SentencePieceModel,
    parse_sentencepiece_model,
)
from fraudprep.llm.texts import (
    WorkerSingleton,
    get_bytes_and_offsets,
    per_slice,
    sanitized_text,
    with_struct_fields,
)
from fraudprep.llm.tokenizing import (
    WordCache,
    to_id_list_array,
    read_tokenizer_file,
    append_end_id,
)

# Both caches share a worker with the automaton, and take about 25 MB each. They change no id.
MAX_CACHED_PAIRS = 100_000
WORD_SLOT_BITS = 19

# Python decodes a stray byte to one of these surrogates on request; the library gives U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def encode_pieces(docs: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Add ``ids``. A null or empty text has the end id alone, or no id without ``add_end``."""
    codec = _broadcast_codec(docs, model_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [
            append_end_id(
                codec.get().encode(texts), codec.get().end_id if add_end else None
            )
        ]

    return with_struct_fields(
        docs, per_slice(encode, "ids array<int>", sanitized_text())
    )


def decode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``.

    A null list gives empty text and a null id is skipped. An id outside the vocabulary is an error.
    """
    codec = _broadcast_codec(docs, model_path)
    ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
    decoded = per_slice(
        lambda lists: [codec.get().decode(lists)], "decoded string", ids
    )
    return with_struct_fields(docs, decoded)


def _broadcast_codec(docs: DataFrame, model_path: str) -> WorkerSingleton["PieceCodec"]:
    model = tuple(parse_sentencepiece_model(read_tokenizer_file(model_path)))
    return WorkerSingleton(
        docs.sparkSession, lambda fields: PieceCodec(SentencePieceModel(*fields)), model
    )


class BacktrackingEncoder:
    """Splits a word into the pieces that merging by score, leftmost first, would give."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._merges_back)

    def split(self, word: str) -> list[str]:
        """The pieces of a word that is not empty. An unknown character is a piece of its own."""
        longest = list(word)
        for last, piece in self._automaton.iter(word):
            longest[last + 1 - len(piece)] = piece
        failed = bytearray(len(word) // 8 + 1)
        chosen, position, piece = [""], 0, longest[0]
        while True:
            end = position + len(piece)
            if not failed[end >> 3] & (1 << (end & 7)) and self._compatible(
                chosen[-1], piece
            ):
                chosen.append(piece)
                if end == len(word):
                    return chosen[1:]
                position, piece = end, longest[end]
            elif len(piece) > 1:
                piece = self._longest_prefix(piece[:-1])
            else:
                failed[position >> 3] |= 1 << (position & 7)
                piece = chosen.pop()
                position -= len(piece)

    def _longest_prefix(self, text: str) -> str:
        while len(text) > 1 and text not in self._scores:
            text = text[:-1]
        return text

    def _merges_back(self, previous: str, piece: str) -> bool:
        """Whether the characters of both merge into just these two. ``previous`` may be empty."""
        parts = list(previous + piece)
        score_of = self._scores.get
        never = -np.inf
        scores = [score_of(left + right, never) for left, right in pairwise(parts)]
        while (best := max(scores, default=never)) > never:
            place = scores.index(best)
            parts[place] += parts.pop(place + 1)
            del scores[place]
            for pair in range(max(place - 1, 0), min(place + 1, len(scores))):
                scores[pair] = score_of(parts[pair] + parts[pair + 1], never)
        return parts == ([previous, piece] if previous else [piece])


class PieceCodec:
    """Encodes and decodes the slices of one task."""

    def __init__(self, model: SentencePieceModel):
        self.vocabulary_size = len(model.pieces)
        self.end_id = model.end_id
        self._model = model
        self._kinds = np.array(model.kinds, np.int8)
        normal, byte_ids = (
            np.flatnonzero(self._kinds == kind).tolist() for kind in (NORMAL, BYTE)
        )
        self._ids = {model.pieces[one]: one for one in normal}
        self._byte_ids = {int(model.pieces[one][1:-1], 16): one for one in byte_ids}
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._backtracker = BacktrackingEncoder(
            {model.pieces[one]: model.scores[one] for one in normal}
        )
        may_cut = self._safe_cuts()
        self._words = WordCache(
            self._encode_words, may_cut, self.vocabulary_size, WORD_SLOT_BITS
        )
        self._surfaces = self._surface_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        if self._model.adds_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return self._words.encode(texts)

    def decode(self, lists: pa.ListArray) -> list[str]:
        return [self._decode_one(ids.values.drop_null().to_numpy()) for ids in lists]

    def _safe_cuts(self) -> np.ndarray:
        """The pairs of bytes that no piece and no character spans."""
        may_cut = np.zeros((256, 256), bool)
        # Without pieces for bytes, a run of unknown characters is one id and must stay whole.
        may_cut[:, np.r_[:0x80, 0xC0:0x100] if self._byte_ids else ord(" ")] = True
        pieces = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        may_cut[pieces[:-1], pieces[1:]] = False
        return may_cut

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return to_id_list_array([self._encode_word(word) for word in words])

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in self._backtracker.split(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids

    def _surface_table(self) -> pa.Array:
        """The bytes that each id stands for."""
        surfaces = {one: piece.encode() for piece, one in self._ids.items()}
        surfaces |= {one: bytes([byte]) for byte, one in self._byte_ids.items()}
        surfaces[self._unknown_id] = self._model.unknown_surface.encode()
        by_id = (surfaces.get(one, b"") for one in range(self.vocabulary_size))
        return pa.array(by_id, pa.large_binary())

    def _decode_one(self, ids: np.ndarray) -> str:
        data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        if not len(data):
            return ""
        kinds = self._kinds[ids]
        first_kind = kinds[np.argmax(kinds != CONTROL)]
        has_prefix = (
            self._model.adds_dummy_prefix
            and first_kind == NORMAL
            and data[0] == ord(" ")
        )
        # Bytes on both sides of a control id never form one character.
        cuts = np.maximum(
            [0, *offsets[:-1][kinds == CONTROL], len(data)], int(has_prefix)
        )
        return "".join(
            _decode_utf8_lossy(data[start:end].tobytes())
            for start, end in pairwise(cuts)
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
