"""Upserts for tables that hold one current row per key: users, terminated plans and restated enrollment.

Each merge is atomic, idempotent and independent of load order. Invalid rows are written to ``rejects_path``, which
should be unique to the load.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import matches_fully
from tidemill.operators.aggregates import distinct_values
from tidemill.operators.columns import project
from tidemill.operators.constraints import exceeds_max_length
from tidemill.operators.filters import all_not_null
from tidemill.operators.joins import join_on
from tidemill.operators.merge import (
    LOADED_AT_COLUMN,
    FIRST_LOADED_AT_COLUMN,
    with_first_loaded_at,
    latest_versions,
)
from tidemill.plans.enrollment.facts import FEED_SCHEMA
from tidemill.plans.enrollment.tables import FACT, TERMINATED_PLANS, USERS
from tidemill.runtime import materialize_as_table, run_concurrently
from tidemill.sources.parquet_files import write_table
from tidemill.sources.versioned import MergeOnReadTable, VersionedTable

MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# A plan's enrollment is reported once per county and month.
ENROLLMENT_KEY = ["key_cp_id", "fips_state_county_code", "plan_year", "report_month"]

_LOAD_TIMESTAMPS_SCHEMA = (
    f"{LOADED_AT_COLUMN} timestamp_ntz, {FIRST_LOADED_AT_COLUMN} timestamp_ntz"
)


def report_period() -> Column:
    """Parse a feed row's year and month into a YYYYMM integer such as 202401, or null if either is malformed."""
    year = F.when(
        matches_fully("plan_year", "[0-9]{4}"), F.col("plan_year").try_cast("int")
    )
    month = F.nullifzero(F.array_position(F.lit(MONTHS), F.col("report_month")))
    return (100 * year + month).cast("int")


def open_current_users_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of current users."""
    deduplicate = partial(
        latest_versions, keys=["user_id"], precedence=[LOADED_AT_COLUMN]
    )
    return MergeOnReadTable(
        spark, path, f"{USERS.schema}, {_LOAD_TIMESTAMPS_SCHEMA}", deduplicate
    )


def merge_users(
    feed: DataFrame, clients_df: DataFrame, table: MergeOnReadTable, rejects_path: str
) -> None:
    """Upsert users, taking all columns from each user's latest row. Rows that violate a constraint are rejected."""
    client_ids_df = distinct_values(clients_df, "client_id").withColumn(
        "client_known", F.lit(True)
    )
    reason = (
        F.when(F.col("user_id").isNull(), "null_key")
        .when(exceeds_max_length(USERS), "too_long")
        .when(
            F.expr("client_id IS NOT NULL AND client_known IS NULL"), "unknown_client"
        )
    )
    flagged_df = join_on(feed, client_ids_df, ["client_id"], "left").select(
        *USERS.columns, LOADED_AT_COLUMN, reason.alias("reason")
    )
    write_tasks = [
        partial(
            table.upsert,
            with_first_loaded_at(flagged_df.filter("reason IS NULL").drop("reason")),
        ),
        partial(write_table, flagged_df.filter("reason IS NOT NULL"), rejects_path),
    ]
    run_concurrently(table.spark, write_tasks)


def open_terminated_plans_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the terminated plans table. It stores each status's period so late data can't overwrite a newer status."""
    deduplicate = partial(
        latest_versions,
        keys=["bid_id"],
        precedence=["period", LOADED_AT_COLUMN, "is_terminated"],
    )
    return MergeOnReadTable(
        spark,
        path,
        f"{TERMINATED_PLANS.schema}, period int, {_LOAD_TIMESTAMPS_SCHEMA}",
        deduplicate,
    )


def merge_terminated_plans(
    feed: DataFrame, table: MergeOnReadTable, rejects_path: str
) -> int:
    """Upsert each plan's latest status by report period, then load time, and return the number of rejected rows."""
    statuses_df = feed.withColumns(
        {"bid_id": F.col("key_cp_id"), "period": report_period()}
    )
    is_valid = (
        all_not_null(["bid_id", "period", "is_terminated"])
        & F.col("is_terminated").isin("0", "1")
        & ~exceeds_max_length(TERMINATED_PLANS)
    )
    valid_df = statuses_df.filter(is_valid).selectExpr(
        "bid_id", "int(is_terminated) AS is_terminated", "period", LOADED_AT_COLUMN
    )
    rejected_df = statuses_df.filter(~is_valid).select(
        "key_cp_id", "plan_year", "report_month", "is_terminated", LOADED_AT_COLUMN
    )
    write_tasks = [
        partial(table.upsert, with_first_loaded_at(valid_df)),
        lambda: write_table(rejected_df, rejects_path).count(),
    ]
    return run_concurrently(table.spark, write_tasks)[1]


def open_current_enrollment_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the current enrollment table, partitioned by report period. Malformed periods share one partition."""
    partition_expr = F.coalesce(report_period().cast("string"), F.lit("other"))
    return VersionedTable(
        spark,
        path,
        f"{FEED_SCHEMA}, {FIRST_LOADED_AT_COLUMN} timestamp_ntz",
        partition_by=partition_expr,
    )


def merge_restatements(
    feed: DataFrame, table: VersionedTable, rejects_path: str
) -> None:
    """Merge enrollment rows, rewriting only the affected monthly partitions. Rows with a null key are rejected."""
    source_df = materialize_as_table(project(feed, [*FACT.columns, LOADED_AT_COLUMN]))
    has_key = all_not_null(ENROLLMENT_KEY)
    deduplicate = partial(
        latest_versions,
        keys=ENROLLMENT_KEY,
        precedence=[LOADED_AT_COLUMN, "enrollments"],
    )
    write_tasks = [
        partial(
            table.merge_partitions,
            with_first_loaded_at(source_df.filter(has_key)),
            deduplicate,
        ),
        partial(write_table, source_df.filter(~has_key), rejects_path),
    ]
    run_concurrently(table.spark, write_tasks)
