"""Load dimension members from a feed and assign them stable surrogate keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.columns import with_constants
from tidemill.operators.constraints import assign_ids, exceeds_max_length
from tidemill.operators.filters import filter_equals
from tidemill.operators.ordering import order_by_keys
from tidemill.operators.reshape import union_by_name
from tidemill.plans.enrollment.tables import Dimension
from tidemill.runtime import materialize, run_concurrently
from tidemill.sources.catalog import CatalogTable
from tidemill.sources.csv_files import write_csv
from tidemill.sources.versioned import VersionedTable

type DimensionTables = Mapping[Dimension, CatalogTable | VersionedTable]

_MEMBER_COLUMNS = ["member_name", "member_code"]
_NULL_CODE_EXPR = "string(NULL)"


def open_dimension_tables(
    spark: SparkSession, base_dir: str, dimensions: Collection[Dimension]
) -> DimensionTables:
    """Open one table per dimension under ``base_dir``. An extra ``load_no`` column tracks which load added a member."""
    return {
        dim: VersionedTable(
            spark, f"{base_dir}/{dim.name}", f"{dim.spec.schema}, load_no int"
        )
        for dim in dimensions
    }


def read_stored_members(tables: DimensionTables) -> DataFrame:
    """Union the dimension tables, tagging each row with its ``dimension``."""
    members_df = union_by_name(
        with_constants(table.read(), {"dimension": dim.name})
        for dim, table in tables.items()
    )
    return (
        members_df
        if "member_code" in members_df.columns
        else members_df.withColumn("member_code", F.expr(_NULL_CODE_EXPR))
    )


def extract_feed_members(
    feed: DataFrame, dimensions: Collection[Dimension]
) -> DataFrame:
    """Extract the distinct members of all dimensions in one scan, with a rejection ``reason`` for invalid ones.

    A null name is rejected if the table requires a name, and ignored otherwise.
    """
    stack_args = ", ".join(
        f"'{dim.name}', {dim.name_source}, {dim.code_source or _NULL_CODE_EXPR}"
        for dim in dimensions
    )
    members_df = feed.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, member_name, member_code)"
    )
    dimension_col = F.col("dimension")
    has_name = F.col("member_name").isNotNull()
    requires_name = dimension_col.isin(
        [dim.name for dim in dimensions if "member_name" in dim.spec.required_columns]
    )
    is_too_long = F.coalesce(
        *(
            F.when(dimension_col == dim.name, exceeds_max_length(dim.spec))
            for dim in dimensions
        )
    )
    reason = F.when(~has_name, "null_name").when(is_too_long, "too_long")
    return (
        members_df.filter(has_name | requires_name)
        .distinct()
        .withColumn("reason", reason)
    )


def load_dimensions(
    feed: DataFrame, tables: DimensionTables, rejects_path: str, load_no: int = 1
) -> None:
    """Append new members to each dimension table in ID order, and write invalid members to ``rejects_path``.

    Existing IDs never change, so rerunning a completed or interrupted load adds only the missing members.
    """
    members_df = materialize(extract_feed_members(feed, tables.keys()))
    with_ids_df = assign_ids(
        members_df.filter("reason IS NULL"),
        read_stored_members(tables),
        _MEMBER_COLUMNS,
        "member_id",
        "dimension",
    )
    new_members_df = materialize(with_constants(with_ids_df, {"load_no": load_no}))
    changed_dimensions = {
        name for (name,) in new_members_df.select("dimension").distinct().collect()
    }

    write_tasks = [
        partial(write_csv, members_df.filter("reason IS NOT NULL"), rejects_path)
    ]
    for dim, table in tables.items():
        if dim.name in changed_dimensions:
            dim_df = filter_equals(new_members_df, "dimension", dim.name)
            write_tasks.append(
                partial(table.append, order_by_keys(dim_df, ["member_id"]))
            )
    run_concurrently(feed.sparkSession, write_tasks)
