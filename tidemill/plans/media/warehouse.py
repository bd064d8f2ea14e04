"""Warehouse tables partitioned by quarter: published impressions, and raw extracts affected by late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by, sum_all_by
from tidemill.operators.merge import loaded_before
from tidemill.operators.reshape import union_by_name
from tidemill.plans.media.extract import (
    EXTRACT_KEYS,
    filter_quarter_rows,
    build_quarterly_extracts,
)
from tidemill.plans.media.quarters import QUARTER, Quarter
from tidemill.plans.media.weekly import PUBLISHED_SCHEMA
from tidemill.runtime import create_literal_df
from tidemill.sources.csv_files import read_written_csv
from tidemill.sources.publishing import Publisher, get_period_dir
from tidemill.sources.versioned import VersionedTable


def read_published(publisher: Publisher, quarters: Sequence[str]) -> DataFrame:
    """Read published quarters from the load directory using the declared schema. Empty strings are read as null."""
    quarter_dirs = [
        get_period_dir(publisher.load_root, quarter) for quarter in quarters
    ]
    return read_written_csv(publisher.spark, quarter_dirs, PUBLISHED_SCHEMA)


def open_impressions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the warehouse table of published impressions."""
    return VersionedTable(spark, path, PUBLISHED_SCHEMA, partition_by=QUARTER)


def load_published(publisher: Publisher, table: VersionedTable) -> list[str]:
    """Incrementally load new or republished quarters and return their labels.

    Each quarter's edition is committed atomically with its data, so a repeated or interrupted load cannot
    duplicate a quarter.
    """
    loaded_editions = table.version().notes
    editions = {
        quarter: publisher.edition(quarter) for quarter in publisher.published_periods()
    }
    pending_quarters = [
        quarter
        for quarter, edition in editions.items()
        if loaded_editions.get(quarter) != edition
    ]
    if pending_quarters:
        table.replace(
            read_published(publisher, pending_quarters),
            partitions=pending_quarters,
            notes=editions,
        )
    return pending_quarters


def open_extracts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of stored quarterly extracts."""
    columns = [
        PUBLISHED_SCHEMA[name].simpleString()
        for name in (QUARTER, *EXTRACT_KEYS, "impressions")
    ]
    return VersionedTable(
        spark, path, f"struct<{','.join(columns)}>", partition_by=QUARTER
    )


def store_extracts(
    delivery_df: DataFrame, quarters: Sequence[Quarter], table: VersionedTable
) -> None:
    """Atomically rebuild the extract partitions for the given quarters, leaving other partitions untouched."""
    table.replace(
        build_quarterly_extracts(filter_quarter_rows(delivery_df, quarters)),
        [quarter.label for quarter in quarters],
    )


def backfill_late_quarters(
    delivery_df: DataFrame,
    quarters: Sequence[Quarter],
    table: VersionedTable,
    since: datetime,
) -> DataFrame:
    """Backfill only the quarters with rows loaded at or after ``since``, and return a report on every quarter."""
    late_counts = dict(
        count_by(
            filter_quarter_rows(delivery_df.filter(~loaded_before(since)), quarters),
            [QUARTER],
        ).collect()
    )
    before_df = table.read()
    if affected_quarters := [
        quarter for quarter in quarters if quarter.label in late_counts
    ]:
        store_extracts(delivery_df, affected_quarters, table)

    late_count_rows = [
        (quarter.label, late_counts.get(quarter.label, 0)) for quarter in quarters
    ]
    metric_dfs = [
        create_literal_df(
            table.spark, late_count_rows, f"{QUARTER} string, late_rows bigint"
        ),
        before_df.selectExpr(QUARTER, "impressions AS impressions_before"),
        table.read().selectExpr(
            QUARTER, "impressions AS impressions_after", "1 AS rows_after"
        ),
    ]
    report_df = sum_all_by(union_by_name(metric_dfs), [QUARTER]).withColumn(
        "replaced", F.col("late_rows") > 0
    )
    return report_df.select(
        QUARTER,
        "late_rows",
        "replaced",
        "impressions_before",
        "impressions_after",
        "rows_after",
    )
