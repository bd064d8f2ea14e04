"""Pack documents into training sequences with best-two-fit, splitting only those longer than a sequence.

The algorithm is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    lengths_to_bounds,
    chunk_batches,
    segment_ids,
    pack_rows,
    concat_ranges,
)
from tidemill.llm.documents import select_keyed_texts
from tidemill.llm.staging import materialize_to_parquet
from tidemill.llm.tokens import distribute_encoder
from tidemill.operators.joins import join_on
from tidemill.runtime import new_work_dir

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 100_000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append the end token and split it into pieces of ``capacity`` tokens, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the row), ``length`` and ``token_ids``
    (little-endian 32-bit integers). Empty text yields a single one-token piece. Rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            token_ids, bounds = encoder().encode(batch["text"])
            piece_counts = -(-np.diff(bounds) // capacity)
            row_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                0,
                bounds[row_idx + 1]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_bounds[:-1] - bounds[row_idx],
                    "length": np.diff(piece_bounds),
                    "token_ids": pack_rows(token_ids, piece_bounds),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return (
        select_keyed_texts(docs).drop("text_hash").mapInArrow(split_into_pieces, schema)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length`` (1 to ``capacity``).

    Rows are partitioned by content hash into groups of about ``pieces_per_group``, each a representative sample of the
    lengths. The task that packs a group receives the lengths but not the payload. Partitioning wastes about half a
    sequence per group. The same hash breaks ties, so packing is deterministic. Existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    indexed = pieces.select(
        F.struct("*").alias("piece"),
        F.xxhash64("*").alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    staged = materialize_to_parquet(
        indexed, new_work_dir(pieces.sparkSession, "pieces")
    )
    num_groups = max(1, math.ceil(staged.count() / pieces_per_group))

    # Duplicate rows are interchangeable, so salt them with the row id to avoid skewing one group.
    duplicate_hashes = staged.groupBy("draw").count().filter("count > 1")
    salt = F.when(F.col("count").isNotNull(), F.col("row"))
    partitioned = join_on(staged, duplicate_hashes, ["draw"], "left").select(
        F.pmod(F.xxhash64("draw", salt), F.lit(num_groups)).alias("group"),
        "draw",
        "row",
        "piece.length",
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "ascending"), ("draw", "ascending"), ("row", "ascending")]
        )
        sequences = list(best_two_fit(group["length"].to_numpy(), capacity))
        piece_counts = np.array([len(sequence) for sequence in sequences])
        lengths = np.fromiter(chain.from_iterable(sequences), np.int64)
        sequence_idx = segment_ids(piece_counts)
        piece_bounds = lengths_to_bounds(lengths)
        offsets = (
            piece_bounds[:-1]
            - piece_bounds[lengths_to_bounds(piece_counts)[sequence_idx]]
        )
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = (
            sequence_idx[length_order] * num_groups + group["group"][0].as_py()
        )
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": sequence_ids,
                "offset": offsets[length_order],
            }
        )

    assignments = partitioned.groupBy("group").applyInArrow(
        pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    packed_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        staged.join(assignments, "row")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``token_ids`` and the pieces' start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Bin-pack ``lengths`` and yield the piece lengths of each sequence.

    Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces if that leaves less unused space. Single-piece sequences skip the swap, since
    the removed piece would just start the next sequence.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    pool = _LengthPool(lengths)
    while pool.longest(capacity):
        sequence, remaining = [], capacity
        while length := pool.longest(remaining):
            sequence.append(pool.take(length))
            remaining -= length
        if (
            remaining
            and len(sequence) > 1
            and sum(pair := pool.best_pair(remaining + sequence[-1])) > sequence[-1]
        ):
            pool.put_back(sequence.pop())
            sequence += map(pool.take, pair)
        yield sequence


class _LengthPool:
    """A multiset of the lengths of unpacked pieces."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._counts = np.bincount(lengths)
        self._lengths = np.flatnonzero(self._counts).tolist()

    def longest(self, capacity: int) -> int:
        """Return the longest available length that fits in ``capacity``, or 0 if none does."""
        idx = bisect_right(self._lengths, capacity)
        return self._lengths[idx - 1] if idx else 0

    def best_pair(self, capacity: int) -> list[int]:
        """Return the two lengths that best fill ``capacity``, or an empty list if no pair fits.

        Ties favor the most balanced pair, which saves short pieces for later sequences.
        """
        lengths = np.flatnonzero(self._counts[:capacity])
        shorter = lengths[2 * lengths <= capacity][::-1]
        longer = lengths[np.searchsorted(lengths, capacity - shorter, side="right") - 1]
        totals = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), longer + shorter, 0
        )
        return (
            [int(longer[totals.argmax()]), int(shorter[totals.argmax()])]
            if totals.any()
            else []
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1
