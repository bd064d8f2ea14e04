"""Streaming file sources and helpers for running streaming jobs that write to tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemill.runtime import materialize
from tidemill.sources.parquet_files import write_table
from tidemill.sources.storage import Storage
from tidemill.sources.versioned import MergeOnReadTable, VersionedTable

# Maximum input bytes per micro-batch. A file larger than this is processed in its own batch.
BATCH_BYTES = 16 << 30

_SOURCE_FILES_SCHEMA = "path string, length bigint, modified bigint"

# Split large micro-batches into multiple files so that tasks can read them in parallel.
_ROWS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class StreamJob:
    """A stream writer, the ``output`` directory holding its checkpoint, and a callable that reads its result.

    A query copies the session config on startup, so ``start_settings`` can apply per-query overrides.
    """

    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]
    start_settings: Callable[[], AbstractContextManager] = nullcontext

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that runs on a processing-time trigger until stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        with self.start_settings():
            return (
                self.writer.option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def upsert_running_totals(
    stream_df: DataFrame,
    compute_increments: Callable[[DataFrame], DataFrame],
    table: MergeOnReadTable,
) -> DataStreamWriter:
    """Return a writer that upserts ``compute_increments(batch_df)`` into a table that sums by key.

    Aggregates that grow with the data and are never finalized are stored in a table to avoid unbounded streaming state.
    Each micro-batch writes only the keys it changes. The table records the last batch ID to make retries idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.version().notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.path} is ahead of the stream's checkpoint; start again in a new output folder"
            )
        if batch_id > last_batch_id:
            table.upsert(compute_increments(batch_df), notes={"batch_id": batch_id})

    return stream_df.writeStream.foreachBatch(upsert_batch)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    staging_dir: str,
    batches: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a stored table in about ``batches`` micro-batches, or more if they would exceed ``batch_bytes``.

    Subsequent runs ingest new files incrementally. A manifest under ``staging_dir`` tracks each file's size and
    modification time. Raises ``RuntimeError`` if a tracked file was modified or deleted, since its rows can't be
    retracted. A table that starts as a single file can't be split into micro-batches, so its files are copied to
    ``staging_dir`` in chunks; other tables are read in place.
    """
    manifest = VersionedTable(
        spark, f"{staging_dir}/source_files", _SOURCE_FILES_SCHEMA
    )
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = materialize(
        listing_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )
    )
    version, new_files_df = manifest.version(), files_df
    if version.number:
        if changed_file := manifest.read().exceptAll(files_df).first():
            raise RuntimeError(
                f"{changed_file.path} has changed since it was streamed; start again in a new output folder"
            )
        new_files_df = files_df.exceptAll(manifest.read())

    file_count, added_bytes = new_files_df.agg(F.count("*"), F.sum("length")).first()
    is_chunked = version.notes.get("in_pieces", file_count == 1)
    if file_count:
        if is_chunked:
            chunks_dir = f"{staging_dir}/pieces/load-{version.number}"
            new_rows_df = spark.read.schema(schema).parquet(
                *(file.path for file in new_files_df.toLocalIterator())
            )
            write_table(
                new_rows_df,
                chunks_dir,
                maxRecordsPerFile=min(
                    math.ceil(new_rows_df.count() / batches), _ROWS_PER_CHUNK
                ),
            )
            added_bytes = Storage(spark).size(chunks_dir)
        manifest.append(
            new_files_df, notes={"in_pieces": is_chunked, "added_bytes": added_bytes}
        )

    target_batch_bytes = math.ceil(
        manifest.version().notes.get("added_bytes", batches * batch_bytes) / batches
    )
    return read_parquet_stream(
        spark,
        f"{staging_dir}/pieces/*" if is_chunked else path,
        schema,
        min(target_batch_bytes, batch_bytes),
    )
