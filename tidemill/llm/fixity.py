"""Fixity checks for WARC archive replicas using Merkle trees.

Each replica is scanned once, in place, to build a tree of a little over 100 bytes per record. Trees can be stored,
moved and compared without the archives. An audit stops early if the root hashes match, and otherwise traverses only
the branches that differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.staging import staging, materialize_to_parquet
from tidemill.llm.warc import RANGE_BYTES, GzipMember, scan_archive
from tidemill.runtime import materialize, get_shared_dir, create_literal_df
from tidemill.sources.storage import Storage

# Path from the root to a record: one of 1,024 file hash buckets ("shelf"), the file, a 16 MiB offset range, a 64 KiB
# offset range, and the record offset. Each node is keyed by a prefix of this path and has a bounded fan-out.
_LEVEL_EXPRESSIONS = {
    "shelf": "pmod(xxhash64(file), 1024)",
    "file": "file",
    "region": "shiftright(offset, 24)",
    "block": "shiftright(offset, 16)",
    "offset": "offset",
}
_TREE_LEVELS = list(_LEVEL_EXPRESSIONS)
_LEAF_SCHEMA = "offset bigint, length bigint, digest binary, intact boolean, record_id string, url string"
_DIFF_SCHEMA = """file string, offset bigint, record_id string, url string, first string, first_length bigint,
    second string, second_length bigint, records bigint, shift bigint"""


@dataclass(frozen=True)
class FixityTree:
    """A Merkle tree stored as one Parquet table per level."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        archive: str,
        folder: str,
        range_bytes: int = RANGE_BYTES,
    ) -> FixityTree:
        """Build a tree over every stored byte of the files under ``archive`` and write it to a new ``folder``.

        Each leaf is a record or a corrupt byte range. Each parent hashes its children's keys and digests in key order.
        """
        level_columns = {
            name: F.expr(expression) for name, expression in _LEVEL_EXPRESSIONS.items()
        }
        leaves = scan_archive(
            spark, archive, _member_to_leaf, _LEAF_SCHEMA, range_bytes
        ).withColumns(level_columns)
        level = materialize_to_parquet(leaves, f"{folder}/depth-{len(_TREE_LEVELS)}")
        for depth in reversed(range(len(_TREE_LEVELS))):
            children = F.sort_array(
                F.collect_list(F.struct(_TREE_LEVELS[depth], "digest"))
            )
            parents = level.groupBy(*_TREE_LEVELS[:depth]).agg(
                F.unhex(F.sha2(F.to_json(children), 256)).alias("digest")
            )
            level = materialize_to_parquet(parents, f"{folder}/depth-{depth}")
        return cls(spark, folder)

    def root(self) -> str:
        """Return the hex digest of the root, which covers the whole replica."""
        return self.nodes(0).first()["digest"].hex()

    def nodes(self, depth: int) -> DataFrame:
        """Read the nodes at ``depth``, where the root has depth 0."""
        return self.spark.read.parquet(f"{self.folder}/depth-{depth}")


def compare_trees(first: FixityTree, second: FixityTree) -> DataFrame:
    """Find all records that differ between two replicas. Returns no rows if they are identical or both empty.

    Each row has ``file``, ``offset``, and the ``record_id`` and ``url`` from an intact copy. ``first`` and ``second``
    hold each replica's status at that offset ('intact', 'damaged' or 'absent'), with lengths in ``first_length`` and
    ``second_length``. If both are 'intact', their contents differ. A record that starts inside a corrupt byte range is
    reported as 'absent'.

    Deleted or inserted bytes shift all later records in a file. Intact records that are displaced by the same ``shift``
    bytes in the second replica are reported as a single 'moved' row, which identifies the first record and gives the
    number of ``records`` and their total length. Every other row covers one record and has a null ``shift``.
    """
    if first.root() == second.root():
        return create_literal_df(first.spark, [], _DIFF_SCHEMA)
    with staging(first.spark) as stage:
        sides = first.nodes(1), second.nodes(1)
        for depth in range(1, len(_TREE_LEVELS)):
            key = _TREE_LEVELS[:depth]
            mismatched_keys = stage(_differing(*sides, key).select(*key))
            sides = [
                tree.nodes(depth + 1).join(mismatched_keys, key, "left_semi")
                for tree in (first, second)
            ]
        mismatches = stage(_differing(*sides, _TREE_LEVELS))
        moved = stage(_find_moved_records(mismatches))
        return materialize(
            _describe_changes(mismatches, moved).unionByName(
                _group_moved_runs(moved), allowMissingColumns=True
            )
        )


def audit_replicas(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Build temporary trees for two archive folders and compare them with ``compare_trees``."""
    with Storage(spark).scratch_folder(get_shared_dir(spark)) as folder:
        return compare_trees(
            FixityTree.build(spark, first, f"{folder}/first"),
            FixityTree.build(spark, second, f"{folder}/second"),
        )


def _member_to_leaf(member: GzipMember) -> dict:
    headers = member.record.headers if member.record else {}
    return {
        "offset": member.offset,
        "length": member.length,
        "digest": member.digest,
        "intact": member.record is not None,
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
    }


def _differing(first: DataFrame, second: DataFrame, key: list[str]) -> DataFrame:
    """Full outer join nodes on ``key`` as structs ``a`` and ``b``, keeping unmatched nodes and digest mismatches."""
    left = first.select(*key, F.struct("*").alias("a"))
    right = second.select(*key, F.struct("*").alias("b"))
    return left.join(right, key, "full").filter("NOT a.digest <=> b.digest")


def _find_moved_records(mismatches: DataFrame) -> DataFrame:
    """Find intact records at different offsets in the two copies of a file, using the lowest offset for duplicates."""

    def get_intact_records(side: str) -> DataFrame:
        leaves = mismatches.filter(f"{side}.intact").select(f"{side}.*")
        return leaves.groupBy("file", "digest").agg(
            F.min(F.struct("offset", "length", "record_id", "url")).alias(side)
        )

    return (
        get_intact_records("a")
        .join(get_intact_records("b"), ["file", "digest"])
        .selectExpr("file", "a.*", "b.offset - a.offset AS shift")
    )


def _group_moved_runs(moved: DataFrame) -> DataFrame:
    runs = moved.groupBy("file", "shift").agg(
        F.min(F.struct("offset", "record_id", "url")).alias("head"),
        F.sum("length").alias("first_length"),
        F.sum("length").alias("second_length"),
        F.count("*").alias("records"),
    )
    return runs.selectExpr(
        "* EXCEPT (head)", "head.*", "'intact' AS first", "'moved' AS second"
    )


def _describe_changes(mismatches: DataFrame, moved: DataFrame) -> DataFrame:
    """Report the mismatches that remain after excluding moved records from both sides."""
    for side, offset_expr in {"a": "offset", "b": "offset + shift"}.items():
        moved_offsets = moved.selectExpr(
            "file", f"{offset_expr} AS offset", "true AS has_moved"
        )
        flagged = mismatches.join(moved_offsets, ["file", "offset"], "left")
        mismatches = flagged.withColumn(
            side, F.when(F.col("has_moved").isNull(), F.col(side))
        ).drop("has_moved")
    status_expr = "CASE WHEN {0}.intact THEN 'intact' WHEN NOT {0}.intact THEN 'damaged' ELSE 'absent' END".format
    return mismatches.filter("a IS NOT NULL OR b IS NOT NULL").selectExpr(
        "file",
        "offset",
        "coalesce(a.record_id, b.record_id) AS record_id",
        "coalesce(a.url, b.url) AS url",
        f"{status_expr('a')} AS first",
        "a.length AS first_length",
        f"{status_expr('b')} AS second",
        "b.length AS second_length",
        "1L AS records",
    )
