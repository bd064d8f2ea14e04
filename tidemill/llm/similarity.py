"""Cluster passages into connected components by exact Jaccard similarity, using an index to generate candidates.

Identical shingle sets are first deduplicated into one node, so exact copies add no further cost. The index emits
candidate pairs where it can bound their number per node and flags the other nodes as ``crowded``. These overflow nodes
go through an exact similarity join, so no edges between them are lost:

1. Prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) puts any two nodes
   that could match into a common bucket. Overlapping buckets form a bucket group (the ``crowd`` column).
2. Each node is compared with the most representative node (hub) of its buckets. This connects a large cluster of
   near-duplicates with one comparison per member.
3. Buckets that are now connected need no more work. In the rest of each bucket group, nodes outside the largest
   component are compared with all others, in bounded-size tiles that return only a spanning set of edges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.batches import flatten, segment_ids
from tidemill.llm.documents import DOCUMENT_KEY
from tidemill.llm.minhash import Passages, fetch_shingle_sets, sketch_passages
from tidemill.llm.staging import Stage
from tidemill.operators.components import to_star_edges, connected_components
from tidemill.operators.joins import join_on, semi_join

# Approximate number of shingles per tile side. A fixed overhead per set also bounds the number of sets.
TILE_SHINGLES, _SET_OVERHEAD = 1 << 18, 256
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Match criteria: passages' ``shingle_words``-word shingle sets need Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def links[T: (Column, np.ndarray)](self, overlap: T, size: T, other_size: T) -> T:
        """Check whether two sets sharing ``overlap`` shingles meet the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio()
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match a set of ``size`` when they share ``overlap`` shingles."""
        numerator, denominator = self._ratio()
        return F.floor((numerator + denominator) * overlap / numerator) - size

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


class CandidateIndex(Protocol):
    """An index that generates candidate pairs from signatures of ``hashes`` symbols."""

    hashes: int

    def candidates(self, nodes: DataFrame, stage: Stage) -> DataFrame:
        """Given ``node``, ``size`` and ``signature``, return pairs ``a``, ``b`` and a ``crowded`` flag for ``a``.

        Colliding nodes must either be paired or both be flagged ``crowded``. A flagged node may be paired with itself.
        The result is read several times.
        """


def cluster_similar_passages(
    docs: DataFrame,
    extract_passages: Callable[[pa.Array], Passages],
    similarity: Similarity,
    index: CandidateIndex,
    stage: Stage,
) -> DataFrame:
    """Return each passage's document key, ``start``, ``end``, shingle set ``size`` and cluster ``label``.

    A passage with no words forms a singleton cluster.
    """
    raw_sketches = sketch_passages(
        docs, extract_passages, similarity.shingle_words, index.hashes
    )
    sketches = stage(raw_sketches.withColumn("node", F.monotonically_increasing_id()))
    identical_sets = sketches.filter("size > 0").groupBy("digest", "size", "signature")
    nodes = stage(identical_sets.agg(F.min("node").alias("node")))

    candidates = index.candidates(nodes, stage)
    candidate_nodes = candidates.select(F.explode(F.array("a", "b")).alias("node"))
    sets = stage(
        fetch_shingle_sets(
            docs,
            semi_join(sketches, candidate_nodes, ["node"]),
            similarity.shingle_words,
        )
    )

    labelled = join_on(
        sketches, nodes.selectExpr("digest", "node AS label"), ["digest"], "left"
    )
    labelled = labelled.select(
        *DOCUMENT_KEY,
        "start",
        "end",
        "size",
        F.coalesce("label", "node").alias("label"),
    )
    return stage(
        _replace_with_roots(
            labelled,
            "label",
            find_similarity_components(candidates, sets, similarity, stage),
        )
    )


def find_similarity_components(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    stage: Stage,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Compute connected components from the matches among candidate pairs and ``crowded`` nodes.

    Returns the ``root`` of each ``node`` that is connected to a node with a smaller id.
    """
    overflow_sets = semi_join(
        sets, candidates.filter("crowded").selectExpr("a AS node"), ["node"]
    )
    hubs = stage(
        _assign_bucket_hubs(stage(_build_prefix_index(overflow_sets, similarity)))
    )
    best_hubs = hubs.groupBy("node").agg(F.max("hub")["node"])
    verified_pairs = _verified(
        candidates.select("a", "b").union(best_hubs), sets, similarity
    )

    edges = verified_pairs.select(F.lit("links"), "a", "b").union(
        hubs.select(F.lit("crowds"), "node", "hub.node")
    )
    roots = connected_components(edges)
    components = roots.filter("graph = 'links'")
    bucket_groups = roots.filter("graph = 'crowds'")

    members = _replace_with_roots(
        _find_unresolved_nodes(hubs, components).withColumn("crowd", F.col("node")),
        "crowd",
        bucket_groups,
    )
    members = stage(join_on(members, sets.select("node", "size"), ["node"]))
    cross_edges = stage(
        _find_cross_component_edges(members, sets, similarity, tile_shingles)
    )
    if cross_edges.isEmpty():
        return components
    merged = connected_components(cross_edges.select(F.lit("links"), "a", "b"))
    return _replace_with_roots(components, "root", merged).unionByName(merged)


def _replace_with_roots(df: DataFrame, name: str, roots: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its root, if it has one."""
    joined = join_on(
        df,
        roots.select(F.col("node").alias(name), F.col("root").alias("new_root")),
        [name],
        "left",
    )
    return joined.withColumn(name, F.coalesce("new_root", name)).drop("new_root")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    pairs = (
        pairs.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = join_on(
            pairs, sets.toDF(side, f"size_{side}", f"shingles_{side}"), [side]
        )
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    return pairs.filter(
        similarity.largest_partner(overlap, F.col("size_a")) >= F.col("size_b")
    )


def _build_prefix_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a matching set.

    The overlap is then limited to that shingle and more frequent ones, which caps the matching set's size at ``reach``.
    The ``typical`` score increases with a set's cosine similarity to the sum of all sets.
    """
    entries = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared = join_on(
        entries, entries.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared.select(
        "shingle",
        "node",
        "size",
        F.row_number().over(frequency_window).cast("long").alias("common"),
        (F.sum("count").over(unbounded_window) / F.sqrt("size")).alias("typical"),
    )
    max_overlap, size = F.col("common"), F.col("size")
    prefixes = ranked.filter(similarity.links(max_overlap, size, max_overlap))
    return prefixes.withColumn(
        "reach", similarity.largest_partner(max_overlap, size)
    ).drop("common")


def _assign_bucket_hubs(prefixes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` (most representative member) of every bucket where it could have a match."""
    buckets = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(F.struct("typical", "node")).alias("hub"),
    )
    entries = join_on(prefixes, buckets, ["shingle"])
    candidates = entries.filter(
        "node != hub.node AND reach >= least_size AND size <= most_reach"
    )
    return candidates.select("node", "hub").distinct()


def _find_unresolved_nodes(hubs: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a hub with a node in a different ``component``."""
    members = hubs.selectExpr(
        "hub.node AS hub", "explode(array(node, hub.node)) AS node"
    )
    members = _replace_with_roots(
        members.withColumn("component", F.col("node")), "component", components
    )
    unresolved_hubs = (
        members.groupBy("hub")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_on(members, unresolved_hubs, ["hub"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _find_cross_component_edges(
    members: DataFrame, sets: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Find edges between the components of each bucket group.

    Every such edge has an endpoint outside the largest component, so only those nodes need to probe.
    """
    component_weights = members.groupBy("crowd", "component").agg(
        F.sum(F.col("size") + _SET_OVERHEAD).alias("weight")
    )
    grids = component_weights.groupBy("crowd").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("rows"),
        F.ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )
    # Each node probes the tiles in its grid row (unless in the largest component) and is probed in its grid column.
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    node_hash = F.xxhash64("node")
    row_tiles = F.transform(
        F.sequence(F.lit(0), num_cols - 1),
        lambda col: F.pmod(node_hash, num_rows) * num_cols + col,
    )
    col_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: row * num_cols + F.pmod(node_hash, num_cols),
    )
    is_outside_largest = F.col("component") != F.col("largest")
    grid_members = join_on(
        join_on(members, grids.filter("rows > 0"), ["crowd"]),
        sets.drop("size"),
        ["node"],
    )
    tile_ids = F.when(
        is_outside_largest, F.array_union(row_tiles, col_tiles)
    ).otherwise(col_tiles)
    tiles = grid_members.withColumn("tile", F.explode(tile_ids))
    is_probe = is_outside_largest & (
        F.expr("tile div columns") == F.pmod(node_hash, num_rows)
    )
    tiles = tiles.select(
        "crowd", "tile", "component", "shingles", is_probe.alias("probes")
    )
    return tiles.groupBy("crowd", "tile").applyInArrow(
        lambda tile: _compute_tile_edges(tile, similarity), "a bigint, b bigint"
    )


def _compute_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return a tile's component edges, multiplying incidence matrices to count each probe's overlap with every set."""
    shingles, sizes = flatten(tile["shingles"].combine_chunks())
    _, col_idx, shingle_counts = np.unique(
        shingles.to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[col_idx] > 1
    row_idx = segment_ids(sizes)[is_shared]
    col_idx = (np.cumsum(shingle_counts > 1) - 1)[col_idx[is_shared]]

    probe_rows = np.flatnonzero(tile["probes"].to_numpy())
    overlap = np.zeros((len(probe_rows), len(tile)), np.int64)
    block_ids, col_idx = np.divmod(col_idx, _COLUMNS_PER_PRODUCT)
    for block_id in np.unique(block_ids):
        in_block = block_ids == block_id
        incidence = np.zeros((len(tile), col_idx[in_block].max() + 1), np.float32)
        incidence[row_idx[in_block], col_idx[in_block]] = 1
        overlap += (incidence[probe_rows] @ incidence.T).astype(np.int64)

    probe_idx, match_idx = np.nonzero(
        similarity.links(overlap, sizes[probe_rows, None], sizes)
    )
    component = tile["component"].to_numpy()
    return pa.table(
        list(
            to_star_edges(
                np.column_stack(
                    [component[probe_rows[probe_idx]], component[match_idx]]
                )
            )
        ),
        names=["a", "b"],
    )
