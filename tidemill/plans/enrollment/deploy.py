"""Create the twelve warehouse tables in the catalog and populate them from the feeds."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by
from tidemill.operators.columns import fill_column_nulls
from tidemill.operators.constraints import flag_violations
from tidemill.operators.joins import join_on
from tidemill.operators.ordering import order_by_keys
from tidemill.operators.reshape import union_by_name
from tidemill.plans.enrollment.accounts import load_users
from tidemill.plans.enrollment.dimensions import load_dimensions
from tidemill.plans.enrollment.merges import (
    merge_terminated_plans,
    open_terminated_plans_table,
)
from tidemill.plans.enrollment.tables import (
    ALL_TABLES,
    CLIENTS,
    FACT,
    FEED_DIMENSIONS,
    SALES_REGION,
    TERMINATED_PLANS,
    USERS,
)
from tidemill.runtime import materialize_as_table, run_concurrently, create_literal_df
from tidemill.sources.catalog import CatalogTable, create_tables
from tidemill.sources.parquet_files import write_table
from tidemill.sources.tables import load_table


@dataclass(frozen=True)
class Feeds:
    """The four source feeds for the warehouse tables, before any constraint is enforced."""

    enrollment: DataFrame
    clients: DataFrame
    users: DataFrame
    regions: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Feeds:
        """Read the four source tables from ``data_dir``."""
        table_names = ("enrollment_feed", "client_orgs", "user_details", "region")
        return cls(*(load_table(spark, data_dir, name) for name in table_names))


def deploy(
    spark: SparkSession, feeds: Feeds, namespace: str, output: str
) -> list[CatalogTable]:
    """Create the tables in ``namespace`` and load them concurrently. Fail without changes if any already exists.

    A new namespace is stored in ``<output>/tables``. Rows that violate a constraint go to ``<output>/quarantine``.
    """
    tables = create_tables(spark, namespace, f"{output}/tables", ALL_TABLES)
    quarantine = f"{output}/quarantine"

    def load_facts() -> None:
        flagged_df = materialize_as_table(flag_violations(feeds.enrollment, FACT))
        tables[FACT].append(flagged_df.filter("fits"))
        write_table(
            flagged_df.filter("NOT fits").select("rejected.*"),
            f"{quarantine}/{FACT.name}",
        )

    def load_terminated_plans() -> None:
        status_table = open_terminated_plans_table(spark, f"{output}/plan_statuses")
        merge_terminated_plans(
            feeds.enrollment, status_table, f"{quarantine}/{TERMINATED_PLANS.name}"
        )
        tables[TERMINATED_PLANS].append(
            order_by_keys(status_table.read(), [TERMINATED_PLANS.primary_key])
        )

    dim_tables = {dimension: tables[dimension.spec] for dimension in FEED_DIMENSIONS}
    load_tasks = [
        load_facts,
        partial(
            load_users,
            feeds.users,
            tables[USERS],
            tables[CLIENTS],
            quarantine,
            client_feed=feeds.clients,
        ),
        load_terminated_plans,
        partial(
            load_dimensions, feeds.enrollment, dim_tables, f"{quarantine}/dimensions"
        ),
        partial(
            load_dimensions,
            feeds.regions,
            {SALES_REGION: tables[SALES_REGION.spec]},
            f"{quarantine}/regions",
        ),
    ]
    run_concurrently(spark, load_tasks)
    return list(tables.values())


def describe_tables(spark: SparkSession, tables: Collection[CatalogTable]) -> DataFrame:
    """Return the catalog metadata and row count of each deployed table."""
    metadata_rows, table_name_dfs = [], []
    for table in tables:
        table_df = table.read()
        properties = table.properties()
        has_identity = properties["identity"] == "true"
        metadata_rows.append(
            (
                table.spec.name,
                len(table_df.columns),
                properties.get("primary_key"),
                has_identity,
            )
        )
        table_name_dfs.append(
            table_df.select(F.lit(table.spec.name).alias("table_name"))
        )
    metadata_df = create_literal_df(
        spark,
        metadata_rows,
        "table_name string, column_count int, primary_key string, has_identity boolean",
    )
    return fill_column_nulls(
        join_on(
            metadata_df,
            count_by(union_by_name(table_name_dfs), ["table_name"]),
            ["table_name"],
            "left",
        ),
        "row_count",
        0,
    )
