"""Enrollment load jobs and data quality checks for the tables in a data directory.

Jobs that persist data write to ``output``, or to a new directory in the cluster's shared storage. Load jobs that take
``since`` run two batches: the rows loaded before that timestamp, then the rest.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import constraints
from tidemill.operators.aggregates import duplicate_rows
from tidemill.operators.columns import project, with_constants
from tidemill.operators.merge import LOADED_AT_COLUMN, merge_action, split_by_load_time
from tidemill.operators.profile import null_counts
from tidemill.operators.reshape import union_by_name
from tidemill.plans.enrollment import accounts, merges
from tidemill.plans.enrollment.deploy import Feeds, deploy, describe_tables
from tidemill.plans.enrollment.dimensions import (
    open_dimension_tables,
    load_dimensions,
    read_stored_members,
)
from tidemill.plans.enrollment.facts import FactStore, count_type_violations
from tidemill.plans.enrollment.merges import ENROLLMENT_KEY
from tidemill.plans.enrollment.tables import (
    CLIENTS,
    COUNTY,
    FACT,
    FEED_DIMENSIONS,
    SALES_REGION,
    TERMINATED_PLANS,
    USERS,
)
from tidemill.runtime import run_concurrently, new_work_dir
from tidemill.sources.parquet_files import write_clustered, write_table
from tidemill.sources.tables import load_table
from tidemill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SECOND_LOAD_START = datetime(2024, 1, 1)


def deploy_declared_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the twelve warehouse tables and run their initial load.

    Uses ``namespace``, or generates a new one. Returns one row per table, with its primary key and row count.
    """
    namespace = namespace or f"enrollment_{uuid.uuid4().hex[:12]}"
    tables = deploy(
        spark,
        Feeds.from_folder(spark, data_dir),
        namespace,
        output or new_work_dir(spark, "deployment"),
    )
    return describe_tables(spark, tables)


def load_enrollment_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_name: str = "initial",
) -> DataFrame:
    """Cast the string-typed enrollment feed to the fact schema and load it, quarantining invalid rows.

    Returns the facts stored in ``loads``; rows with schema violations go to ``quarantine``. Reusing a ``load_name``
    overwrites that load, and a new name appends to the table.
    """
    store = FactStore(spark, output or new_work_dir(spark, "enrollment"))
    store.load(project(_load_feed(spark, data_dir), FACT.columns), load_name)
    return project(store.facts(), FACT.columns)


def load_enrollment_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the state, county, organization and plan attribute dimensions, assigning surrogate keys.

    Returns one row per dimension and member. Each dimension has its own table, and members that exceed a length limit
    are written to ``rejected_members``.
    """
    output = output or new_work_dir(spark, "dimensions")
    tables = open_dimension_tables(spark, output, FEED_DIMENSIONS)
    load_dimensions(
        _load_feed(spark, data_dir), tables, f"{output}/rejected_members/load=1"
    )
    return read_stored_members(tables).select(
        "dimension", "member_id", "member_name", "member_code"
    )


def extend_county_dimension(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Load the county dimension incrementally in two batches, preserving existing surrogate keys.

    Returns the stored table, where ``load_no`` identifies the load that added each county.
    """
    output = output or new_work_dir(spark, "dimensions")
    tables = open_dimension_tables(spark, output, [COUNTY])
    for load_no, batch_df in enumerate(
        split_by_load_time(_load_feed(spark, data_dir), since), start=1
    ):
        load_dimensions(
            batch_df, tables, f"{output}/rejected_members/load={load_no}", load_no
        )
    return tables[COUNTY].read().toDF("county_id", "county", "county_code", "load_no")


def load_client_orgs(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the clients that have a unique ID and a name within the length limit.

    Returns every feed row with its ``outcome``; rows that aren't ``loaded`` go to ``quarantine``. With ``strict``, any
    rejected row fails the load instead.
    """
    output = output or new_work_dir(spark, "accounts")
    feed = load_table(spark, data_dir, "client_orgs")
    return accounts.load_clients(
        feed,
        _open_account_table(spark, output, CLIENTS),
        f"{output}/quarantine",
        strict,
    )


def load_users(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the users that satisfy the primary key, length and client foreign key constraints.

    Clients are loaded first unless they are already stored. Returns every feed row with its ``outcome``. ``strict``
    behaves as in ``load_client_orgs``.
    """
    output = output or new_work_dir(spark, "accounts")
    clients = _open_account_table(spark, output, CLIENTS)
    users = _open_account_table(spark, output, USERS)
    client_feed = (
        load_table(spark, data_dir, "client_orgs") if clients.is_new() else None
    )
    user_feed = load_table(spark, data_dir, "user_details")
    return accounts.load_users(
        user_feed, users, clients, f"{output}/quarantine", strict, client_feed
    )


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Upsert each user's latest valid record into ``current_users``.

    Returns one row per user, with the ``merge_action`` of the second load. Rows that violate a constraint go to
    ``invalid_users``.
    """
    output = output or new_work_dir(spark, "users")
    table = merges.open_current_users_table(spark, f"{output}/current_users")
    clients_df = load_table(spark, data_dir, "client_orgs")
    for load_no, batch_df in enumerate(
        split_by_load_time(load_table(spark, data_dir, "user_details"), since), start=1
    ):
        merges.merge_users(
            batch_df, clients_df, table, f"{output}/invalid_users/load={load_no}"
        )
    return table.read().select(*USERS.columns, merge_action(since))


def upsert_terminated_plans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Upsert each plan's termination status from its latest reported month.

    Returns one row per plan, stored in ``plan_statuses``. Invalid rows are written to ``unusable_statuses`` and their
    count is logged.
    """
    output = output or new_work_dir(spark, "terminated_plans")
    table = merges.open_terminated_plans_table(spark, f"{output}/plan_statuses")
    for load_no, batch_df in enumerate(
        split_by_load_time(_load_feed(spark, data_dir), since), start=1
    ):
        rejected_count = merges.merge_terminated_plans(
            batch_df, table, f"{output}/unusable_statuses/load={load_no}"
        )
        log.info(
            "load %d of the terminated-plan list had %d unusable rows",
            load_no,
            rejected_count,
        )
    return project(table.read(), TERMINATED_PLANS.columns)


def merge_enrollment_restatements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Merge restated enrollment figures, replacing the previously reported values.

    Returns one row per plan, county and month; the full rows are stored in ``current_enrollment``. Rows with a null in
    any key column go to ``null_keys``.
    """
    output = output or new_work_dir(spark, "restatements")
    table = merges.open_current_enrollment_table(spark, f"{output}/current_enrollment")
    for load_no, batch_df in enumerate(
        split_by_load_time(_load_feed(spark, data_dir), since), start=1
    ):
        merges.merge_restatements(batch_df, table, f"{output}/null_keys/load={load_no}")
    return table.read().select(
        *ENROLLMENT_KEY, "enrollments", LOADED_AT_COLUMN, merge_action(since)
    )


def write_clustered_enrollment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed clustered by plan and county to speed up plan lookups.

    Writes ``clustered_enrollment``. Returns one row per plan, with its row, county and file counts. File boundaries
    may vary between runs.
    """
    path = f"{output or new_work_dir(spark, 'clustered')}/clustered_enrollment"
    clustered_df = write_clustered(
        _load_feed(spark, data_dir), path, ["key_cp_id", "fips_state_county_code"]
    )
    return clustered_df.groupBy("key_cp_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("fips_state_county_code").alias("county_count"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )


def enrollment_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that violate the fact table's schema, for the feed provider to review.

    Returns one row per column and ``bad_value``, with the ``reason`` and the number of affected rows.
    """
    return count_type_violations(_load_feed(spark, data_dir))


def repeated_enrollment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed rows with a duplicate plan, county and month key, which would double-count enrollment.

    Returns every duplicate row, with the number of ``occurrences`` of its key.
    """
    return duplicate_rows(
        project(
            _load_feed(spark, data_dir),
            [*ENROLLMENT_KEY, "enrollments", LOADED_AT_COLUMN],
        ),
        ENROLLMENT_KEY,
    )


def primary_key_violations(
    spark: SparkSession, data_dir: str, since: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Find the user IDs that would violate the primary key if rows loaded at or after ``since`` were appended.

    Returns one row per violating ID, with the ``reason`` and its new and existing row counts.
    """
    existing_df, new_df = split_by_load_time(
        load_table(spark, data_dir, "user_details"), since
    )
    return constraints.primary_key_violations(new_df, [USERS.primary_key], existing_df)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user rows that reference a client missing from the client feed.

    A null ``client_id`` is not a violation.
    """
    users_df = project(load_table(spark, data_dir, "user_details"), USERS.columns)
    return constraints.foreign_key_violations(
        users_df, load_table(spark, data_dir, "client_orgs"), [CLIENTS.primary_key]
    )


def required_value_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the client, user and sales region feeds for nulls in required columns.

    Returns one row per required column. Violating rows are written to ``evidence``, in one directory per table.
    """
    output = output or new_work_dir(spark, "required_values")
    required_columns = {
        "client_orgs": CLIENTS.required_columns,
        "user_details": USERS.required_columns,
        "region": [SALES_REGION.name_source],
    }
    write_tasks, null_count_dfs = [], []
    for table_name, columns in required_columns.items():
        feed = load_table(spark, data_dir, table_name)
        write_tasks.append(
            partial(
                write_table,
                constraints.required_violations(feed, columns),
                f"{output}/evidence/{table_name}",
            )
        )
        null_count_dfs.append(
            with_constants(
                null_counts(project(feed, columns)), {"table_name": table_name}
            )
        )
    run_concurrently(spark, write_tasks)
    return union_by_name(null_count_dfs).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count AS violations",
        "NOT any_null AS passed",
    )


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "enrollment_feed")


def _open_account_table(
    spark: SparkSession, output: str, spec: constraints.TableSpec
) -> VersionedTable:
    return VersionedTable(spark, f"{output}/{spec.name}", spec.schema)
