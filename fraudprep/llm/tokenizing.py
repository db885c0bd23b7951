"""Shared tokenizer utilities: file loading, the encoder interface and a word-level cache."""

import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from numpy.lib.stride_tricks import sliding_window_view

from fraudprep.errors import InputError
from fraudprep.llm.texts import get_bytes_and_offsets, get_lengths

MAX_FILE_BYTES = 64 << 20

# At the default size, the word cache uses about 100 MB per worker regardless of the corpus.
CACHE_SLOT_BITS = 21
KEY_BYTES = 24
MAX_CACHED_IDS = 11
# A lookup needs a few hundred bytes per word, so even a single long text is processed in batches.
WORD_BATCH_SIZE = 1 << 15

_KEY_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Masks that pad a key with 0xFF, indexed by word length. That byte never occurs in UTF-8.
_KEY_PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_WORD_SEPARATOR = " ~ "


class Encoder(Protocol):
    """Encodes texts as lists of token ids less than ``vocabulary_size``."""

    vocabulary_size: int

    def encode(self, texts: pa.Array) -> pa.ListArray: ...


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a local file on the driver, raising ``InputError`` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise InputError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def append_end_id(ids: pa.ListArray, end_id: int | None) -> pa.ListArray:
    """Append ``end_id`` to each list, unless it is ``None``."""
    if end_id is None:
        return ids
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), values)


class WordCache:
    """A fixed-size, direct-mapped cache from words to token ids, with vectorized reads and writes.

    ``can_split[a, b]`` is true if a text can be split between bytes a and b without changing its
    token ids. A word is the segment between two consecutive split points.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        can_split: np.ndarray,
        vocabulary_size: int,
        slot_bits: int | None = None,
    ):
        self._slot_bits = slot_bits or CACHE_SLOT_BITS
        self._encode_words = encode_words
        self._may_cut = can_split.ravel()
        self._keys = np.zeros(
            (1 << self._slot_bits, len(_KEY_HASH_MULTIPLIERS)), np.uint64
        )
        id_dtype = np.min_scalar_type(vocabulary_size)
        # Each row holds a word's token count followed by its token ids.
        self._rows = np.zeros((1 << self._slot_bits, 1 + MAX_CACHED_IDS), id_dtype)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        batches = (
            boundaries[i : i + WORD_BATCH_SIZE + 1]
            for i in range(0, len(boundaries), WORD_BATCH_SIZE)
        )
        results = (
            self._look_up(data[batch[0] : batch[-1]], batch - batch[0])
            for batch in batches
        )
        counts, ids = map(np.concatenate, zip(*results))
        id_offsets = np.r_[0, np.cumsum(counts)]
        return pa.ListArray.from_arrays(
            id_offsets[boundaries.searchsorted(offsets)], ids.astype(np.int32)
        )

    def _look_up(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token count and the flattened token ids, encoding any cache misses."""
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)

        keys = _build_cache_keys(data, boundaries)
        slots = ((keys @ _KEY_HASH_MULTIPLIERS) >> (64 - self._slot_bits)).astype(
            np.int64
        )
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])
        rows = self._rows.take(slots, axis=0)
        starts = np.arange(1, rows.size, rows.shape[1])
        counts = rows[:, 0].astype(np.int64)

        missed_words = words.take(misses).dictionary_encode()
        encoded = self._encode_words(
            missed_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        dict_indices = missed_words.indices.to_numpy()
        starts[misses] = (
            rows.size + encoded.offsets.to_numpy().astype(np.int64)[dict_indices]
        )
        counts[misses] = get_lengths(encoded)[dict_indices]
        id_buffer = np.concatenate(
            [rows.ravel(), encoded.values.to_numpy().astype(rows.dtype)]
        )

        is_cacheable = (np.diff(boundaries)[misses] < KEY_BYTES) & (
            counts[misses] <= MAX_CACHED_IDS
        )
        to_cache = misses[is_cacheable][
            np.unique(slots[misses[is_cacheable]], return_index=True)[1]
        ]
        ids_to_cache = id_buffer.take(
            starts[to_cache, None] + np.arange(MAX_CACHED_IDS), mode="clip"
        )
        self._keys[slots[to_cache]] = keys[to_cache]
        self._rows[slots[to_cache]] = np.column_stack([counts[to_cache], ids_to_cache])

        id_offsets = np.r_[0, np.cumsum(counts)]
        return (
            counts,
            id_buffer[
                np.repeat(starts - id_offsets[:-1], counts) + np.arange(id_offsets[-1])
            ],
        )


def _build_cache_keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Pad or truncate each word to a fixed-width key.

    Only keys that contain padding are cached, so words of ``KEY_BYTES`` or more always miss.
    """
    prefixes = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
        boundaries[:-1]
    ]
    return prefixes.view(np.uint64) | _KEY_PADDING.take(
        np.diff(boundaries), axis=0, mode="clip"
    )


def to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    return pa.array(id_lists, pa.list_(pa.int32()))


class JsonEncoder:
    """Wraps a tokenizer from the ``tokenizers`` library, without adding special tokens.

    Set ``splits_words`` if the tokenizer splits on and discards whitespace, and also splits before
    a period or comma that follows a letter. Only uncached words are then passed to the library,
    which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: bytes, splits_words: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = 1 + max(self._tokenizer.get_vocab().values())
        self._words = None
        if splits_words:
            can_split = np.zeros((256, 256), bool)
            can_split[:, ord(" ")] = True
            can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
            self._words = WordCache(
                self._encode_together, can_split, self.vocabulary_size
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words is None:
            return self._encode_apart(texts.to_pylist())
        return self._words.encode(pc.replace_substring(texts, "\n", " "))

    def _encode_apart(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return to_id_list_array([encoding.ids for encoding in encodings])

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode words joined by a separator, which costs half as much as encoding each one.

        Falls back to encoding them separately if the separator's token id is ambiguous.
        """
        groups = (
            words[start : start + 64] + [""] for start in range(0, len(words), 64)
        )
        encoded = self._encode_apart(
            [_WORD_SEPARATOR, *map(_WORD_SEPARATOR.join, groups)]
        )
        ids = encoded.values.to_numpy()
        sep_indices = np.flatnonzero(ids == ids[:1])
        if len(encoded[0]) != 1 or len(sep_indices) != len(words) + 1:
            return self._encode_apart(words)
        return pa.ListArray.from_arrays(
            sep_indices - np.arange(len(sep_indices)), np.delete(ids, sep_indices)
        )
