"""Word shingling and MinHash sketches for text passages. Each shingle is represented by its 64-bit hash."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    TokenizedTexts,
    lengths_to_bounds,
    flag_run_starts,
    flatten,
    chunk_batches,
    segment_ids,
    pack_rows,
    concat_ranges,
    span_hashes,
)
from tidemill.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    fetch_texts,
    select_keyed_texts,
)

# Signatures store each MinHash value as a 16-bit symbol.
SYMBOL_TYPE, SYMBOL_BYTES = "<u2", 2


@dataclass(frozen=True)
class Passages:
    """Word spans in a batch of texts. Each covers words ``start`` to ``end`` (exclusive) of the text at ``row``."""

    words: TokenizedTexts
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted, distinct shingles and their bounds. A passage under ``width`` words has one."""
        offsets = self.words.bounds[self.row] + self.start
        lengths = self.end - self.start
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        starts = concat_ranges(offsets, counts)
        shingles = span_hashes(
            self.words.hashes(),
            starts,
            starts + np.repeat(np.minimum(lengths, width), counts),
        )
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_new = flag_run_starts(shingles, segment_ids(counts))
        return shingles[is_new], lengths_to_bounds(is_new)[bounds]


def sketch_passages(
    docs: DataFrame,
    extract_passages: Callable[[pa.Array], Passages],
    width: int,
    n_hashes: int,
) -> DataFrame:
    """Compute a MinHash sketch for each passage that ``extract_passages`` finds in a batch of texts.

    Each row has the document key, ``start`` and ``end``, the ``size`` of the shingle set, a 128-bit ``digest`` of the
    whole set (null if it is empty) and a ``signature`` of ``n_hashes`` symbols.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            passages = extract_passages(batch["text"])
            shingles, bounds = passages.shingle_sets(width)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None
                for a, b in pairwise(bounds.tolist())
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(passages.row) for name in DOCUMENT_KEY},
                    "start": passages.start.astype(np.int32),
                    "end": passages.end.astype(np.int32),
                    "size": np.diff(bounds),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": pack_rows(
                        compute_signatures(shingles, bounds, n_hashes),
                        n_hashes * np.arange(len(bounds)),
                    ),
                }
            )

    schema = f"{KEY_SCHEMA}, start int, end int, size bigint, digest binary, signature binary"
    return select_keyed_texts(docs).mapInArrow(sketch_batches, schema)


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash symbols per set. The match rate of two signatures estimates Jaccard similarity."""
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(n_hashes)], np.uint32
    )
    values = shingles.astype(np.uint32) | 1
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    starts = bounds[nonempty_rows]
    permuted = np.empty_like(values)
    signatures = np.zeros((len(bounds) - 1, n_hashes), SYMBOL_TYPE)
    for column, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
        signatures[nonempty_rows, column] = (min_hashes * multiplier) >> 16
    return signatures


def fetch_shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Return the ``shingles`` of each ``node`` in ``wanted``, located by document key, ``start`` and ``end``.

    Shingle sets are larger than their texts, so they are recomputed for the few passages that need them, not stored.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            spans, counts = flatten(batch["places"])
            node, start, end = (field.to_numpy() for field in spans.flatten())
            shingles, bounds = Passages(
                TokenizedTexts.of(batch["text"]), segment_ids(counts), start, end
            ).shingle_sets(width)
            shingle_sets = pa.ListArray.from_arrays(bounds.astype(np.int32), shingles)
            yield pa.record_batch(
                {"node": node, "size": np.diff(bounds), "shingles": shingle_sets}
            )

    requests = wanted.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("node", "start", "end")).alias("places")
    )
    return fetch_texts(docs, requests).mapInArrow(
        shingle_batches, "node bigint, size bigint, shingles array<bigint>"
    )
