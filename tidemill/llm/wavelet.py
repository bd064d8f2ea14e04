"""Store id sequences as bit planes with rank and select, based on "The Wavelet Matrix" (Information Systems, 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemill.llm.batches import lengths_to_bounds


class BitPlane:
    """A bit vector packed into 64-bit words. The per-word rank index is computed on load rather than stored."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._ones_before = lengths_to_bounds(np.bitwise_count(words))
        self.ones = int(self._ones_before[-1])

    @classmethod
    def pack(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array, with at least one padding bit so that ``rank`` is defined at the end position."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view("<u8")
        )

    def unpack(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_idx = np.searchsorted(word_ranks, ranks, side="right") - 1
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        prefix_counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return 64 * word_idx + (
            prefix_counts <= (ranks - word_ranks[word_idx])[:, None]
        ).sum(axis=1)


@dataclass(frozen=True)
class WaveletMatrix:
    """One plane per id bit, most significant first. Each level stably partitions the ids by that bit, zeros first."""

    length: int
    planes: list[BitPlane]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.pack(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(len(ids), planes)

    @classmethod
    def from_bytes(cls, length: int, data: bytes) -> WaveletMatrix:
        """Deserialise a matrix of ``length`` ids from the output of ``to_bytes``."""
        return cls(
            length,
            [
                BitPlane(words)
                for words in np.frombuffer(data, "<u8").reshape(-1, length // 64 + 1)
            ],
        )

    def to_bytes(self) -> bytes:
        """Serialise the matrix by concatenating its planes."""
        return b"".join(plane.words.tobytes() for plane in self.planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ranks = plane.rank(positions)
            bits = plane.rank(positions + 1) - ranks
            ids = 2 * ids + bits
            positions = np.where(
                bits, self.length - plane.ones + ranks, positions - ranks
            )
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of an id."""
        start, end = self._final_range(token_id)
        return int(end - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        positions = np.arange(*self._final_range(token_id))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each level's partitioning, from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack(self.length)
            n_zeros = self.length - plane.ones
            restored_ids = np.empty_like(ids)
            restored_ids[np.flatnonzero(~bits)] = ids[:n_zeros]
            restored_ids[np.flatnonzero(bits)] = ids[n_zeros:] | (1 << shift)
            ids = restored_ids
        return ids

    def _final_range(self, token_id: int) -> np.ndarray:
        """Return the contiguous ``[start, end)`` range that an id occupies after the last level's partitioning."""
        bounds = np.array(
            [0, self.length if 0 <= token_id < 1 << len(self.planes) else 0]
        )
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            ranks = plane.rank(bounds)
            bounds = (
                self.length - plane.ones + ranks
                if token_id >> shift & 1
                else bounds - ranks
            )
        return bounds
