"""Deduplicate long passages that also occur in an earlier document, using MinHash LSH over paragraphs.

Paragraphs whose bands collide are verified by exact Jaccard similarity and clustered by connected components.

Paragraph matching misses passages that are embedded in a paragraph or span a line break. Each sliding window of words
is therefore banded too, using a single MinHash that adjacent windows usually share. Consecutive windows with the same
MinHash form a run. Colliding runs are compared for equality as a whole, and window by window only if they differ. This
finds every exact duplicate that is at least one window long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    TokenizedTexts,
    lengths_to_bounds,
    flag_run_starts,
    flatten,
    chunk_batches,
    segment_ids,
    concat_ranges,
    span_hashes,
)
from tidemill.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    fetch_texts,
    join_by_document_key,
    filter_by_bitmap,
    select_keyed_texts,
)
from tidemill.llm.minhash import SYMBOL_BYTES, Passages
from tidemill.llm.similarity import Similarity, cluster_similar_passages
from tidemill.llm.staging import Stage, staging
from tidemill.operators.joins import join_on
from tidemill.runtime import materialize

MIN_PASSAGE_WORDS = 50
BAND_RECALL = 0.999

_SPAN_SCHEMA = f"{KEY_SCHEMA}, band bigint, start int, end int, content bigint"
_IS_SOURCE = "doc_id <=> source_doc_id"


@dataclass(frozen=True)
class LSHBanding:
    """An LSH index that splits signatures into ``bands`` of ``rows`` symbols.

    Paragraphs in a bucket larger than ``bucket_size`` are flagged as ``crowded``.
    """

    bands: int
    rows: int
    bucket_size: int = 4

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = BAND_RECALL, max_hashes: int = 64
    ) -> LSHBanding:
        """Choose the most rows per band, then the fewest bands, that achieve ``recall`` for a pair at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if 1 - (1 - threshold**rows) ** bands >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
        )

    @property
    def hashes(self) -> int:
        """The number of symbols in a signature."""
        return self.bands * self.rows

    def candidates(self, nodes: DataFrame, stage: Stage) -> DataFrame:
        """Return candidate pairs from small buckets and flag paragraphs in oversized buckets as ``crowded``."""
        band_bytes = self.rows * SYMBOL_BYTES
        buckets = [
            F.xxhash64(
                F.lit(i), F.substring("signature", i * band_bytes + 1, band_bytes)
            )
            for i in range(self.bands)
        ]
        entries = nodes.select(
            F.col("node").alias("a"), F.explode(F.array(*buckets)).alias("bucket")
        )
        collisions = stage(
            join_on(
                entries,
                entries.groupBy("bucket").count().filter("count > 1"),
                ["bucket"],
            )
        )
        small_buckets = collisions.filter(F.col("count") <= self.bucket_size)
        pairs = small_buckets.join(
            small_buckets.selectExpr("bucket", "a AS b"), "bucket"
        ).filter("a < b")
        overflow_nodes = collisions.filter(
            F.col("count") > self.bucket_size
        ).selectExpr("a", "a", "true")
        return stage(
            pairs.selectExpr("a", "b", "false AS crowded")
            .union(overflow_nodes)
            .distinct()
        )


def find_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    similarity: Similarity = Similarity(),
    recall: float = BAND_RECALL,
) -> DataFrame:
    """Find the word spans to remove because they also occur in a document with a smaller id.

    A paragraph (line) of at least ``min_words`` words is a duplicate if its similarity cluster includes a paragraph of
    such a document. A window of ``min_words`` words is a duplicate if such a document contains it verbatim, ignoring
    whitespace and ASCII case. Null ids sort last, and repeats under the same id do not count as duplicates.

    Returns each span's document key, word offsets ``start`` (zero-based) and ``end`` (exclusive), and the minimum
    ``source_doc_id`` of the matches merged into it. Spans within a document are never adjacent or overlapping.
    """
    spark = docs.sparkSession
    with staging(spark) as stage:
        banding = LSHBanding.tuned(similarity.threshold, recall)
        clusters = cluster_similar_passages(
            docs,
            partial(_split_paragraphs, min_words=min_words),
            similarity,
            banding,
            stage,
        )
        paragraphs = materialize(
            _select_duplicates(_with_source_doc_id(clusters, ["label"])).distinct()
        )
    with staging(spark) as stage:
        return materialize(
            _merge_overlapping_passages(
                paragraphs.unionByName(_find_duplicate_windows(docs, min_words, stage))
            )
        )


def remove_passages(
    docs: DataFrame, passages: DataFrame, list_column: str | None = None
) -> DataFrame:
    """Remove the words covered by ``passages``, and their trailing whitespace, from each row's text.

    Rows without passages are unchanged. If ``list_column`` is set, it lists the passages removed from each row.
    """
    passage_list = F.sort_array(
        F.collect_list(F.struct("start", "end", "source_doc_id"))
    )
    boundaries = F.sort_array(F.flatten(F.collect_list(F.array("start", "end"))))
    by_document = passages.groupBy(*DOCUMENT_KEY).agg(
        passage_list.alias("passages"), boundaries.alias("flips")
    )

    text = F.col("document.text")
    retained_words = filter_by_bitmap(
        F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), F.col("flips")
    )
    deduped_text = F.concat(
        F.regexp_extract(text, r"^\s*", 0), F.array_join(retained_words, "")
    )
    document = F.col("document").withField(
        "text", F.when(F.col("flips").isNull(), text).otherwise(deduped_text)
    )
    if list_column:
        document = document.withField(list_column, F.coalesce("passages", F.array()))
    return (
        join_by_document_key(docs, by_document)
        .select(document.alias("document"))
        .select("document.*")
    )


def _split_paragraphs(texts: pa.Array, min_words: int) -> Passages:
    lines, line_counts = flatten(pc.split_pattern(texts, "\n"))
    by_line = TokenizedTexts.of(lines)
    by_text = replace(by_line, bounds=by_line.bounds[lengths_to_bounds(line_counts)])
    line_idx = np.flatnonzero(np.diff(by_line.bounds) >= min_words)
    row_idx = segment_ids(line_counts)[line_idx]
    doc_starts = by_text.bounds[row_idx]
    return Passages(
        by_text,
        row_idx,
        by_line.bounds[line_idx] - doc_starts,
        by_line.bounds[line_idx + 1] - doc_starts,
    )


def _find_duplicate_windows(docs: DataFrame, width: int, stage: Stage) -> DataFrame:
    """Find windows, and whole runs of windows, that occur verbatim in a document with a smaller id."""
    runs = stage(
        select_keyed_texts(docs).mapInArrow(
            partial(_band_windows, width=width), _SPAN_SCHEMA
        )
    )
    id_hash = F.xxhash64("doc_id")
    bands = runs.groupBy("band").agg(
        (F.min(id_hash) != F.max(id_hash)).alias("collides"),
        (F.min("content") != F.max("content")).alias("varies"),
    )
    collisions = _with_source_doc_id(
        stage(join_on(runs, bands.filter("collides"), ["band"])), ["band", "content"]
    )

    # Later copies of a run are removed whole, so only the source copy needs comparing with other runs in its band.
    source_runs = collisions.filter(f"varies AND {_IS_SOURCE}").groupBy(*DOCUMENT_KEY)
    requests = stage(
        source_runs.agg(F.collect_set(F.struct("band", "start", "end")).alias("runs"))
    )
    windows = stage(
        fetch_texts(docs, requests).mapInArrow(
            partial(_split_runs, width=width), _SPAN_SCHEMA
        )
    )
    return _select_duplicates(collisions).unionByName(
        _select_duplicates(_with_source_doc_id(windows, ["band", "content"]))
    )


def _band_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of windows with the same minimum shingle hash. A shingle is half a window long."""
    shingle_words = (width + 1) // 2
    for batch in chunk_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        shingle_starts = np.arange(max(len(words.codes) - shingle_words + 1, 0))
        word_hashes = words.hashes()
        shingle_hashes = span_hashes(
            word_hashes, shingle_starts, shingle_starts + shingle_words
        )
        window_counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
        row_idx = segment_ids(window_counts)
        start = concat_ranges(0, window_counts)
        band = _sliding_minimum(shingle_hashes, width - shingle_words + 1)[
            words.bounds[row_idx] + start
        ]
        run_starts = np.flatnonzero(flag_run_starts(band, row_idx))
        ends = start[run_starts] + np.diff(run_starts, append=len(band)) + width - 1
        yield _build_span_batch(
            batch,
            Passages(words, row_idx[run_starts], start[run_starts], ends),
            band[run_starts],
            word_hashes,
        )


def _split_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        runs, run_counts = flatten(batch["runs"])
        band, start, end = (field.to_numpy() for field in runs.flatten())
        window_counts = end - start - width + 1
        row_idx = np.repeat(segment_ids(run_counts), window_counts)
        start = concat_ranges(start, window_counts)
        yield _build_span_batch(
            batch,
            Passages(words, row_idx, start, start + width),
            np.repeat(band, window_counts),
            words.hashes(),
        )


def _build_span_batch(
    batch: pa.RecordBatch, spans: Passages, band: np.ndarray, word_hashes: np.ndarray
) -> pa.RecordBatch:
    doc_starts = spans.words.bounds[spans.row]
    return pa.record_batch(
        {
            **{name: batch[name].take(spans.row) for name in DOCUMENT_KEY},
            "band": band,
            "start": spans.start.astype(np.int32),
            "end": spans.end.astype(np.int32),
            "content": span_hashes(
                word_hashes, doc_starts + spans.start, doc_starts + spans.end
            ),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _with_source_doc_id(passages: DataFrame, cluster_key: list[str]) -> DataFrame:
    """Add ``source_doc_id``, the minimum ``doc_id`` in each passage's cluster."""
    return join_on(
        passages,
        passages.groupBy(*cluster_key).agg(F.min("doc_id").alias("source_doc_id")),
        cluster_key,
    )


def _select_duplicates(passages: DataFrame) -> DataFrame:
    return passages.filter(f"NOT ({_IS_SOURCE})").select(
        *DOCUMENT_KEY, "start", "end", "source_doc_id"
    )


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping passages within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = passages.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_ids = with_start_flags.withColumn(
        "stretch", F.count_if("opens").over(doc_window)
    )
    merged_spans = with_span_ids.groupBy(*DOCUMENT_KEY, "stretch").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_doc_id").alias("source_doc_id"),
    )
    return merged_spans.drop("stretch")
