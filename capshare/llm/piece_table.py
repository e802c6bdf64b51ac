"""Piece tables, which represent documents as descriptors of byte ranges in immutable buffers.

Splitting or reordering a document only changes its descriptors, so neither copies any text. The bytes are read only
when a document is materialized or hashed. A table holds a batch of documents with the same number of pieces each;
unused pieces are empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from capshare.llm.arrays import from_bytes
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

DESCRIPTOR_DTYPE = np.dtype(
    [("buffer", np.int8), ("start", np.int64), ("stop", np.int64)]
)


class PieceTable(NamedTuple):
    """Row ``i`` of ``pieces`` holds the descriptors of document ``i``, in reading order. Offsets are in bytes."""

    buffers: tuple[memoryview, ...]
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PieceTable:
        """Create a table with one piece per text, backed by the column's own buffer. Nulls are treated as empty."""
        data, bounds = from_bytes(texts, np.uint8)
        return cls(
            (memoryview(data).toreadonly(),),
            _build_descriptors(0, bounds[:-1, None], bounds[1:, None]),
        )

    def split(self, offsets: np.ndarray) -> PieceTable:
        """Split each document's last piece at its row of ascending ``offsets``, relative to the start of that piece."""
        last = self.pieces[:, -1:]
        bounds = np.hstack([last["start"], last["start"] + offsets, last["stop"]])
        new_pieces = _build_descriptors(last["buffer"], bounds[:, :-1], bounds[:, 1:])
        return self._replace(pieces=np.hstack([self.pieces[:, :-1], new_pieces]))

    def append(
        self, buffer: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> PieceTable:
        """Append a row of pieces from a new buffer to each document."""
        new_pieces = _build_descriptors(len(self.buffers), starts, stops)
        return PieceTable(
            (*self.buffers, memoryview(buffer)), np.hstack([self.pieces, new_pieces])
        )

    def permute(self, permutations: np.ndarray) -> PieceTable:
        """Reorder the pieces, moving piece ``permutations[i, j]`` of document ``i`` to position ``j``."""
        return self._replace(
            pieces=np.take_along_axis(self.pieces, permutations, axis=1)
        )

    def unpermute(self, permutations: np.ndarray) -> PieceTable:
        """Undo ``permute``."""
        return self.permute(np.argsort(permutations, axis=1))

    def first(self, count: int) -> PieceTable:
        return self._replace(pieces=self.pieces[:, :count])

    def streams(self) -> Iterator[list[memoryview]]:
        """Yield each document as a list of memory views, one per piece."""
        for row in self.pieces.tolist():
            yield [
                self.buffers[buffer_idx][start:stop] for buffer_idx, start, stop in row
            ]

    def texts(self) -> pa.Array:
        return pa.array(map(b"".join, self.streams()), pa.binary()).view(pa.string())

    def digests(self) -> pa.Array:
        """Return each document's SHA-256 hex digest, computed incrementally over its pieces."""
        return pa.array(map(_sha256, self.streams()), pa.string())


def _build_descriptors(
    buffer_idx: np.ndarray | int, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    pieces = np.empty(stops.shape, DESCRIPTOR_DTYPE)
    pieces["buffer"], pieces["start"], pieces["stop"] = buffer_idx, starts, stops
    return pieces


def _sha256(pieces: list[memoryview]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()
