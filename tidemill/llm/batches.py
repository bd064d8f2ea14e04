"""Vectorised helpers for processing Arrow batches in tasks: chunking, tokenization and span hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TEXT_BYTES_PER_CHUNK = 2 << 20

# The odd 64-bit constants of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = TEXT_BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``chunk_bytes`` of ``text`` each to bound task memory. Rows are never split."""
    for batch in batches:
        chunk_ids = (
            lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // chunk_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(flag_run_starts(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, so that segment ``i`` spans ``bounds[i]:bounds[i + 1]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``lengths[i]``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    flags = np.ones(len(columns[0]), bool)
    flags[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return flags


def pack_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.ravel())]
    )


def unpack_rows(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a non-null binary or string column, along with its row offsets."""
    _, offsets, data = column.buffers()
    offset_type = (
        np.int64 if column.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)[
        column.offset :
    ].astype(np.int64)
    values = np.frombuffer(data[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the length of each list."""
    return lists.flatten(), pc.list_value_length(lists).to_numpy()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]``, in time independent of span length."""
    powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    for mixer in _MIXERS:
        hashes = (hashes ^ (hashes >> 31)) * np.uint64(mixer)
    return (hashes ^ (hashes >> 31)).view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded, ASCII-lowercased words. Text ``i`` is encoded as ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        tokens, counts = flatten(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_bounds(is_word)[lengths_to_bounds(counts)],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
