"""A file format for token ids, bit-packed to the minimum width that the vocabulary requires.

All numbers are little-endian::

    blocks         BLOCK_IDS ids each (the last may have fewer), LSB first, padded to 8-id groups
    block offsets  uint64 start offset of each block, plus the end offset of the last block
    documents      int64 document id, int64 cumulative token count, one-byte id validity flag
    footer         uint32 bits per id, uint32 ids per block, uint64 ids, uint64 documents, MAGIC
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 14

_FOOTER_FORMAT = "<IIQQ8s"
_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])


def bits_per_id(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent ``vocabulary_size`` distinct ids."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids into ``width`` bits each, using eight lanes since eight ids are byte-aligned."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> width):
        raise ValueError(f"an id does not fit in {width} bits")
    lanes = np.pad(ids, (0, -len(ids) % 8)).astype("<u8").reshape(-1, 8)
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = (lanes[:, lane] << shift).view(np.uint8).reshape(-1, 8)
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= shifted[:, byte]
    return packed.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Decode the output of :func:`pack`. The result includes any padding ids."""
    lanes = np.empty((len(packed) // width, 8), np.uint32)
    padded = packed + bytes(width + 8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        words = np.ndarray(len(lanes), "<u8", padded, first_byte, (width,))
        lanes[:, lane] = (words >> shift) & ((1 << width) - 1)
    return lanes.ravel()


class PackedWriter:
    """Writes documents to a stream incrementally, buffering less than one block of token ids."""

    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream, self._width = stream, width
        self._waiting = np.empty(0, np.int32)
        self._offsets = [0]
        self._documents = []
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["end"] = self.n_ids + np.cumsum(
            token_ids.value_lengths().to_numpy(), dtype=np.int64
        )
        self._documents.append(documents.tobytes())
        values = token_ids.flatten().to_numpy()
        self.n_ids, self.n_documents = self.n_ids + len(values), self.n_documents + len(
            documents
        )
        self._waiting = np.concatenate([self._waiting, values])
        while len(self._waiting) >= BLOCK_IDS:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        footer = struct.pack(
            _FOOTER_FORMAT, self._width, BLOCK_IDS, self.n_ids, self.n_documents, MAGIC
        )
        offsets = np.array(self._offsets, _OFFSET_DTYPE).tobytes()
        self._stream.write(b"".join([offsets, *self._documents, footer]))

    def _write_block(self) -> None:
        block, self._waiting = self._waiting[:BLOCK_IDS], self._waiting[BLOCK_IDS:]
        self._offsets.append(
            self._offsets[-1] + self._stream.write(pack(block, self._width))
        )


class PackedReader:
    """Random-access reader for one file. Document ``n`` spans ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        if not footer.endswith(MAGIC):
            raise ValueError("not a finished file of packed ids")
        self.width, self._block_ids, self.n_ids, n_documents, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        n_offsets = -(-self.n_ids // self._block_ids) + 1
        index_size = (
            n_offsets * _OFFSET_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index_bytes = file.read_at(index_size, file.size() - footer_size - index_size)
        documents = np.frombuffer(
            index_bytes, _DOCUMENT_DTYPE, offset=n_offsets * _OFFSET_DTYPE.itemsize
        )
        self._file = file
        self._offsets = np.frombuffer(index_bytes, _OFFSET_DTYPE, n_offsets).tolist()
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.r_[0, documents["end"]]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"the file has {self.n_ids} ids, not {start} to {stop}")
        first_block, offset_in_block = divmod(start, self._block_ids)
        start_byte = self._offsets[first_block]
        end_byte = self._offsets[-(-stop // self._block_ids)]
        return unpack(
            self._file.read_at(end_byte - start_byte, start_byte), self.width
        )[offset_in_block:][: stop - start]

    def documents(self, rows: slice) -> list[np.ndarray]:
        """Return the token ids of consecutive documents, selected by their position in the file."""
        bounds = self.bounds[rows.start : rows.stop + 1]
        token_ids = self.read(bounds[0], bounds[-1])
        return [token_ids[start:stop] for start, stop in pairwise(bounds - bounds[0])]
