"""Store a tokenised corpus as wavelet-matrix shards that support scans, random access, counts and search.

A shard is one Zstandard-compressed file with the bit planes of its tokens and the ids and lengths of its documents.
Each shard is a single-row Parquet file, so Spark's writer can commit shards on any file system and task retries do
not create duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.batches import lengths_to_bounds, chunk_batches, pack_rows
from tidemill.llm.documents import DOCUMENT_KEY, select_keyed_texts
from tidemill.llm.staging import materialize_to_parquet
from tidemill.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder, distribute_encoder
from tidemill.llm.wavelet import WaveletMatrix
from tidemill.operators.ordering import order_by_keys

SHARD_TOKENS = 2 << 20

# ``part`` is the id of the partition that wrote the shard; ``start`` is the shard's token offset in that partition.
_SHARD_SCHEMA = "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, planes binary"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenise each row, append the EOS token and write the token ids to a new folder in ascending ``doc_id`` order.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents never span shards. Null ids
    sort first, ties are broken by text hash, and duplicate rows are kept. An empty text encodes to just the EOS token.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, doc_lengths, token_ids in _iter_shards(
            batches, get_encoder(), shard_tokens
        ):
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start": [start],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_lengths": [doc_lengths],
                    "planes": [WaveletMatrix.build(token_ids).to_bytes()],
                }
            )
            start += len(token_ids)

    materialize_to_parquet(
        order_by_keys(select_keyed_texts(docs), DOCUMENT_KEY).mapInArrow(
            build_shards, _SHARD_SCHEMA
        ),
        folder,
        maxRecordsPerFile=1,
    )
    return TokenShards(docs.sparkSession, folder)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[int], np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each shard."""
    doc_ids, buffered_docs, n_tokens = [], [], 0
    for batch in chunk_batches(batches):
        token_ids, bounds = encoder.encode(batch["text"])
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, bounds[1:-1]), strict=True
        ):
            doc_ids.append(doc_id)
            buffered_docs.append(doc_tokens)
            if (n_tokens := n_tokens + len(doc_tokens)) >= shard_tokens:
                yield doc_ids, list(map(len, buffered_docs)), np.concatenate(
                    buffered_docs
                )
                doc_ids, buffered_docs, n_tokens = [], [], 0
    if buffered_docs:
        yield doc_ids, list(map(len, buffered_docs)), np.concatenate(buffered_docs)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    tokens: WaveletMatrix


class TokenShards:
    """Query interface for a folder of shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
        # One row per writer task, so this is bounded by Spark's limit of 2 ** 24 partitions.
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        shards_with_offsets = shards.join(
            F.broadcast(part_sizes.select("part", part_offset.alias("before"))), "part"
        )
        self._shards = shards_with_offsets.withColumn(
            "start", F.col("start") + F.col("before")
        )

    def documents(self) -> DataFrame:
        """Decode all documents to ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""

        def decode_shard(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "token_ids": pack_rows(
                    shard.tokens.decode().astype(TOKEN_ID_DTYPE), shard.doc_bounds
                ),
            }

        return _map_shards(
            self._shards,
            decode_shard,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the range ``[start, end)``, decoding only those tokens."""

        def read_range(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.tokens.length)
            )
            return {
                "position": shard.start + positions,
                "token_id": shard.tokens.access(positions),
            }

        overlapping_shards = self._shards.filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        return _map_shards(
            overlapping_shards, read_range, "position bigint, token_id bigint"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, using two rank queries per bit plane per shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> dict:
            return {
                "token_id": np.array(unique_ids, np.int64),
                "n": np.fromiter(map(shard.tokens.count, unique_ids), np.int64),
            }

        shard_counts = _map_shards(
            self._shards, count_tokens, "token_id bigint, n bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.tokens.occurrences(token_id)
            doc_idx = np.searchsorted(shard.doc_bounds, positions, side="right") - 1
            offsets = positions - shard.doc_bounds[doc_idx]
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": offsets,
            }

        return _map_shards(
            self._shards,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    """Deserialise shards one at a time, apply ``shard_fn`` to each and concatenate the results."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                tokens = WaveletMatrix.from_bytes(
                    row["n_tokens"].as_py(), row["planes"].as_py()
                )
                bounds = lengths_to_bounds(row["doc_lengths"].values.to_numpy())
                yield pa.record_batch(
                    shard_fn(
                        _Shard(
                            row["start"].as_py(), row["doc_ids"].values, bounds, tokens
                        )
                    )
                )

    return shards.mapInArrow(map_partition, schema)
