"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

Only line hashes are sorted. The result is a compressed keep bitmap per document, applied to the text as a final step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    flag_run_starts,
    flatten,
    chunk_batches,
    segment_ids,
    concat_ranges,
    unpack_rows,
)
from tidemill.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    dropped_count,
    join_by_document_key,
    filter_by_bitmap,
    select_keyed_texts,
)
from tidemill.llm.staging import staging
from tidemill.operators.joins import join_on
from tidemill.operators.ordering import order_by_keys
from tidemill.runtime import materialize

MIN_DOCUMENTS = 10

_LINE_SCHEMA = f"key binary, {KEY_SCHEMA}, position int"


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Find duplicate lines and return a keep bitmap for each document that has lines to drop.

    A line's key is its text, trimmed of ASCII whitespace and ASCII-lowercased; keys are compared by 128-bit hash.
    A line is dropped if its key has at least ``min_length`` characters and occurs in at least ``min_documents``
    documents. ``keep_first`` retains the first occurrence, ordered by id (nulls first) and position. Rows with the
    same id and text count as one document and share a bitmap.

    The bitmap is run-length encoded: ``flips`` lists the zero-based line numbers at which it toggles between keep and
    drop, starting with keep.
    """
    with staging(docs.sparkSession) as stage:
        lines = stage(
            select_keyed_texts(docs).mapInArrow(
                partial(_hash_lines, min_length=min_length), _LINE_SCHEMA
            )
        )
        # Range-partition by document and position too, so a very common line is spread across tasks to avoid skew.
        sorted_lines = order_by_keys(lines, ["key", *DOCUMENT_KEY, "position"])
        scan_lines = partial(
            _scan_sorted_lines, min_documents=min_documents, keep_first=keep_first
        )
        drop_candidates = stage(sorted_lines.mapInArrow(scan_lines, _LINE_SCHEMA))

        boundary_drops = _resolve_boundary_lines(
            drop_candidates.filter("key IS NOT NULL"), min_documents, keep_first
        )
        dropped = drop_candidates.filter("key IS NULL").unionByName(boundary_drops)
        positions = dropped.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("position").alias("dropped")
        )
        next_positions = F.transform("dropped", lambda position: position + 1)
        flips = F.concat(
            F.array_except("dropped", next_positions),
            F.array_except(next_positions, "dropped"),
        )
        return materialize(
            positions.select(*DOCUMENT_KEY, F.sort_array(flips).alias("flips"))
        )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Remove dropped lines from each row's ``text``. Rows without a bitmap keep their text, even if it is null.

    If ``count_column`` is given, the number of dropped lines is written to that column.
    """
    text = F.col("document.text")
    flips = F.col("flips")
    filtered_text = F.when(flips.isNull(), text).otherwise(
        F.array_join(filter_by_bitmap(F.split(text, "\n"), flips), "\n")
    )
    document = F.col("document").withField("text", filtered_text)
    if count_column:
        document = document.withField(count_column, dropped_count(flips))
    return (
        join_by_document_key(docs, bitmaps)
        .select(document.alias("document"))
        .select("document.*")
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        lines, counts = flatten(pc.split_pattern(batch["text"], "\n"))
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        hashes = map(
            xxhash.xxh3_128_digest,
            keys.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        rows = batch.select(DOCUMENT_KEY).take(segment_ids(counts))
        rows = rows.add_column(0, "key", pa.array(hashes, pa.binary()))
        rows = rows.append_column(
            "position", pa.array(concat_ranges(0, counts), pa.int32())
        )
        yield rows.filter(pc.greater_equal(pc.utf8_length(keys), min_length))


def _scan_sorted_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines, yielding dropped lines with a null key and unresolved lines with their key intact.

    The first and last key of a batch may continue in other batches. Their lines in the first ``min_documents``
    documents are left unresolved, which is enough to check the threshold later; any further lines are always dropped.
    """
    for batch in filter(len, batches):
        key_halves = unpack_rows(batch["key"], "u8")[0].reshape(-1, 2).T
        doc_key_columns = [
            batch["doc_id"].is_null(),
            batch["doc_id"].fill_null(0),
            batch["text_hash"],
        ]
        is_new_key = flag_run_starts(*key_halves)
        is_new_doc = is_new_key | flag_run_starts(
            *(column.to_numpy(zero_copy_only=False) for column in doc_key_columns)
        )

        run_starts = np.flatnonzero(is_new_key)
        run_ids = np.cumsum(is_new_key) - 1
        doc_rank = np.cumsum(is_new_doc) - np.cumsum(is_new_doc)[run_starts][run_ids]
        is_unresolved = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            doc_rank < min_documents
        )
        is_dropped = np.bincount(run_ids, is_new_doc)[run_ids] >= min_documents
        if keep_first:
            position = batch["position"].to_numpy()
            is_dropped &= (doc_rank > 0) | (position > position[run_starts][run_ids])
        yield batch.set_column(
            0, "key", pc.if_else(is_unresolved, batch["key"], None)
        ).filter(is_unresolved | is_dropped)


def _resolve_boundary_lines(
    unresolved_lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the lines to drop among those whose key may span a batch boundary."""
    location = F.struct(*DOCUMENT_KEY, "position")
    first_positions = unresolved_lines.groupBy("key", *DOCUMENT_KEY).agg(
        F.min("position").alias("position")
    )
    key_stats = first_positions.groupBy("key").agg(
        F.count("*").alias("documents"), F.min(location).alias("first")
    )
    dropped = join_on(
        unresolved_lines, key_stats.filter(F.col("documents") >= min_documents), ["key"]
    )
    return (
        dropped.filter(location != F.col("first")) if keep_first else dropped
    ).select(*unresolved_lines.columns)
