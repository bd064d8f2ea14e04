"""Near-duplicate document detection with an LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import TokenizedTexts, unpack_rows
from tidemill.llm.documents import DOCUMENT_KEY, join_by_document_key
from tidemill.llm.minhash import SYMBOL_BYTES, SYMBOL_TYPE, Passages
from tidemill.llm.similarity import Similarity, cluster_similar_passages
from tidemill.llm.staging import Stage, staging
from tidemill.operators.joins import join_on
from tidemill.runtime import materialize

_BATCHES_PER_SCAN = 20


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest whose trees are sort orders of signatures, where similar sets are neighbours sharing a long prefix.

    Each tree labels a node with ``depth`` symbols, and labels that share the first ``min_depth`` form a bucket. The
    number of trees is chosen so that a pair at the similarity threshold shares no bucket with probability at most
    ``miss_rate``. Buckets with more than ``leaf_size`` nodes are split on longer prefixes until their leaves fit.
    """

    similarity: Similarity = Similarity()
    miss_rate: float = 1e-7
    min_depth: int = 4
    depth: int = 8
    leaf_size: int = 4

    @property
    def trees(self) -> int:
        """The number of trees needed to achieve ``miss_rate``."""
        tree_miss_rate = 1 - self.similarity.threshold**self.min_depth
        return next(
            n_trees for n_trees in count(1) if tree_miss_rate**n_trees <= self.miss_rate
        )

    @property
    def hashes(self) -> int:
        """The number of symbols in a signature."""
        return self.trees * self.depth

    def candidates(self, nodes: DataFrame, stage: Stage) -> DataFrame:
        """Pair neighbours in small buckets, and each node in an oversized one with its best match across all trees."""
        label_bytes = self.depth * SYMBOL_BYTES
        labels = F.array(
            *(
                F.substring("signature", tree * label_bytes + 1, label_bytes)
                for tree in range(self.trees)
            )
        )
        # Labels from different trees are independent, so all trees share one sort. A huge bucket spans many partitions.
        sorted_labels = nodes.select(
            F.explode(labels).alias("label"), "node", "size"
        ).orderBy("label", "node")
        pairs = sorted_labels.mapInArrow(
            self._scan, "a bigint, b bigint, prefix bigint, crowded boolean"
        )
        pair_scores = stage(
            pairs.groupBy("a", "b", "crowded").agg(F.sum("prefix").alias("prefix"))
        )
        best_matches = (
            pair_scores.filter("crowded")
            .groupBy("a", "crowded")
            .agg(F.max(F.struct("prefix", "b"))["b"].alias("b"))
        )
        return (
            pair_scores.filter("NOT crowded").drop("prefix").unionByName(best_matches)
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_SCAN):
            for columns in self._neighbours(pa.concat_batches(list(batch_group))):
                yield pa.record_batch(columns, names=["a", "b", "prefix", "crowded"])

    def _neighbours(self, entries: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        """Pair each entry of a sorted batch with the next entry in its bucket and with the others in its leaf."""
        node = entries["node"].to_numpy()
        size = entries["size"].to_numpy()
        labels = unpack_rows(entries["label"], SYMBOL_TYPE)[0].reshape(-1, self.depth)
        leaf_depth, is_crowded = self._leaves(_common_prefix_lengths(labels, 1))
        yield [
            node[is_crowded],
            node[is_crowded],
            np.zeros_like(node[is_crowded]),
            is_crowded[is_crowded],
        ]

        for step in range(1, self.leaf_size):
            prefix_lengths = _common_prefix_lengths(labels, step)
            idx = np.flatnonzero(
                prefix_lengths >= (self.min_depth if step == 1 else leaf_depth[:-step])
            )
            idx = idx[
                self.similarity.links(
                    np.minimum(size[idx], size[idx + step]), size[idx], size[idx + step]
                )
            ]
            low, high = np.minimum(node[idx], node[idx + step]), np.maximum(
                node[idx], node[idx + step]
            )
            yield [low, high, prefix_lengths[idx], is_crowded[idx]]
            yield [
                column[is_crowded[idx]]
                for column in (high, low, prefix_lengths[idx], is_crowded[idx])
            ]

    def _leaves(
        self, adjacent_prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's leaf depth and ``crowded`` flag, set if its bucket is oversized or may span batches."""
        depths = range(self.min_depth, self.depth + 1)
        buckets = [
            np.cumsum(np.append(0, adjacent_prefix_lengths < depth)) for depth in depths
        ]
        extra_depth = sum(
            np.bincount(bucket_ids)[bucket_ids] > self.leaf_size
            for bucket_ids in buckets
        )
        return self.min_depth + extra_depth, (extra_depth > 0) | (buckets[0] == 0) | (
            buckets[0] == buckets[0][-1]
        )


def near_duplicate_groups(
    docs: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Group near-duplicate rows into connected components. Every edge is verified against the full shingle sets.

    Returns each row's document key, ``n_shingles``, ``component_id`` (the smallest id in its group, null if there is
    none) and ``is_first``, which marks one document per group: the one with that id, with ties broken by text hash.
    Words are ASCII-lowercased for comparison. A text shorter than the shingle width counts as one shingle, and a text
    with no words has no edges.
    """
    with staging(docs.sparkSession) as stage:
        clustered = cluster_similar_passages(
            docs, _texts_as_passages, forest.similarity, forest, stage
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *DOCUMENT_KEY)
        groups = join_on(
            clustered,
            clustered.groupBy("label").agg(F.min(sort_key).alias("first")),
            ["label"],
        ).select(
            *DOCUMENT_KEY,
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (sort_key == F.col("first")).alias("is_first"),
        )
        return materialize(groups)


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the first document of each group with all its columns, deduplicating it if its row is repeated."""
    groups = near_duplicate_groups(docs, forest)
    deduplicated = join_by_document_key(
        docs,
        groups.filter("NOT is_first").select(*DOCUMENT_KEY).distinct(),
        "left_anti",
    )
    if (
        not groups.filter("is_first")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        deduplicated = deduplicated.dropDuplicates(DOCUMENT_KEY)
    return deduplicated.select("document.*")


def _texts_as_passages(texts: pa.Array) -> Passages:
    words = TokenizedTexts.of(texts)
    return Passages(
        words,
        np.arange(len(texts)),
        np.zeros(len(texts), np.int64),
        np.diff(words.bounds),
    )


def _common_prefix_lengths(labels: np.ndarray, step: int) -> np.ndarray:
    """Return the common prefix length of each label and the label ``step`` positions after it."""
    return np.logical_and.accumulate(labels[:-step] == labels[step:], axis=1).sum(
        axis=1
    )
