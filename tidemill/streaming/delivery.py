"""Streaming jobs for ad delivery data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import total
from tidemill.functions.text import normalize_label, trim
from tidemill.operators.aggregates import find_duplicate_keys, sum_all_by
from tidemill.operators.joins import anti_join, join_on, semi_join
from tidemill.operators.merge import LOADED_AT_COLUMN, FIRST_LOADED_AT_COLUMN
from tidemill.operators.ordering import top_n_per_group
from tidemill.plans.media.extract import filter_agency_rows, filter_quarter_rows
from tidemill.plans.media.quarters import HISTORY, QUARTER, Quarter
from tidemill.runtime import materialize, session_setting
from tidemill.sources.versioned import MergeOnReadTable, VersionedTable
from tidemill.streaming.jobs import StreamJob, upsert_running_totals

# A refresh runs this many days after the end of the week.
GRACE_DAYS = 7

_CAMPAIGN_KEY = [QUARTER, "campaign_id"]
_CONFLICTS_SCHEMA = f"""{QUARTER} string, campaign_id bigint, buy_count bigint, first_buy string, second_buy string,
    conflict_at timestamp_ntz, batch_id bigint"""


def build_weekly_totals_job(delivery_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains a table of impression totals by week, campaign and market."""
    keys = ["bda_start_week", "campaign_id", "market"]
    agency_df = (
        filter_agency_rows(delivery_df)
        .filter("bda_start_week IS NOT NULL")
        .withColumn("market", normalize_label("dma"))
    )
    table = MergeOnReadTable(
        delivery_df.sparkSession,
        f"{output_dir}/weekly_totals",
        "bda_start_week date, campaign_id bigint, market string, row_count bigint, impressions bigint",
        partial(sum_all_by, keys=keys),
    )
    increments_df = agency_df.select(*keys, F.lit(1).alias("row_count"), "impressions")
    return StreamJob(
        upsert_running_totals(increments_df, lambda batch_df: batch_df, table),
        output_dir,
        table.read,
    )


def build_late_delivery_job(
    delivery_df: DataFrame, output_dir: str, grace_days: int = GRACE_DAYS
) -> StreamJob:
    """Build a job that counts rows arriving too late for a refresh, by load date. State is one row per day."""
    load_day = F.col(LOADED_AT_COLUMN).cast("date")
    delay_days = F.datediff(load_day, "bda_end_week")
    daily_df = delivery_df.groupBy(load_day.alias("load_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days > grace_days).alias("late_rows"),
        total(F.when(delay_days > grace_days, F.col("impressions"))).alias(
            "late_impressions"
        ),
        F.max(delay_days).alias("max_delay_days"),
    )
    table = VersionedTable(
        delivery_df.sparkSession, f"{output_dir}/late_delivery", daily_df.schema
    )
    writer = daily_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    # Each shuffle partition has its own state store files; the overhead of thousands would dominate this small state.
    limit_state_stores = partial(
        session_setting, delivery_df.sparkSession, "spark.sql.shuffle.partitions", "4"
    )
    return StreamJob(writer, output_dir, table.read, start_settings=limit_state_stores)


def build_unmapped_codes_job(
    delivery_df: DataFrame,
    products_df: DataFrame,
    output_dir: str,
    quarters: Sequence[Quarter] = HISTORY,
) -> StreamJob:
    """Build a job that appends rows with a missing or unmapped product code to an evidence table.

    Rows are stored as received, plus their quarter and the ``trimmed_code`` join key. The job's result aggregates
    them by quarter and code.
    """
    quarter_df = filter_quarter_rows(delivery_df, quarters).withColumn(
        "trimmed_code", trim("product_code")
    )
    mapping_df = products_df.filter("product_code IS NOT NULL").withColumnRenamed(
        "product_code", "trimmed_code"
    )
    unmapped_df = anti_join(quarter_df, mapping_df, [QUARTER, "trimmed_code"])
    path = f"{output_dir}/unmapped_rows"

    def read_summary() -> DataFrame:
        evidence_df = delivery_df.sparkSession.read.schema(unmapped_df.schema).parquet(
            path
        )
        return evidence_df.groupBy(
            QUARTER, F.col("trimmed_code").alias("product_code")
        ).agg(
            F.count("*").alias("row_count"),
            total("impressions").alias("impressions"),
            F.min(LOADED_AT_COLUMN).alias(FIRST_LOADED_AT_COLUMN),
        )

    return StreamJob(
        unmapped_df.writeStream.format("parquet").option("path", path),
        output_dir,
        read_summary,
    )


def build_buy_conflicts_job(
    delivery_df: DataFrame, output_dir: str, quarters: Sequence[Quarter] = HISTORY
) -> StreamJob:
    """Build a job that tracks campaigns with more than one buy in a quarter.

    A table stores the first-seen timestamp of each campaign's buys. Merging by minimum is idempotent, so batches can
    be replayed, and an out-of-order row still moves its buy's timestamp earlier. Each batch upserts its own
    timestamps and recomputes conflicts only for the campaigns it contains.
    """
    spark = delivery_df.sparkSession
    keys = [*_CAMPAIGN_KEY, "buy"]
    buys_df = (
        filter_quarter_rows(delivery_df, quarters)
        .filter("campaign_id IS NOT NULL")
        .select(*keys, LOADED_AT_COLUMN)
    )

    def get_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.min(LOADED_AT_COLUMN).alias(LOADED_AT_COLUMN))

    def get_latest_conflicts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*_CAMPAIGN_KEY)
            .agg(F.max_by(F.struct("*"), "batch_id").alias("row"))
            .select("row.*")
        )

    first_seen_table = MergeOnReadTable(
        spark, f"{output_dir}/buy_sightings", buys_df.schema, get_first_seen
    )
    conflicts_table = MergeOnReadTable(
        spark, f"{output_dir}/conflicts", _CONFLICTS_SCHEMA, get_latest_conflicts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_seen_df = materialize(get_first_seen(batch_df))
        first_seen_table.upsert(first_seen_df)
        affected_df = get_first_seen(
            semi_join(first_seen_table.layers(), first_seen_df, _CAMPAIGN_KEY)
        )
        conflicts_table.upsert(
            _find_buy_conflicts(affected_df).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
        )

    return StreamJob(
        buys_df.writeStream.foreachBatch(process_batch),
        output_dir,
        lambda: conflicts_table.read().drop("batch_id"),
    )


def _find_buy_conflicts(first_seen_df: DataFrame) -> DataFrame:
    first_two_buys_df = (
        top_n_per_group(
            first_seen_df, 2, [LOADED_AT_COLUMN, "buy"], _CAMPAIGN_KEY, "buy_no"
        )
        .groupBy(*_CAMPAIGN_KEY)
        .agg(
            F.min_by("buy", "buy_no").alias("first_buy"),
            F.max_by("buy", "buy_no").alias("second_buy"),
            F.max(LOADED_AT_COLUMN).alias("conflict_at"),
        )
    )
    buy_counts_df = find_duplicate_keys(first_seen_df, _CAMPAIGN_KEY).withColumnRenamed(
        "occurrences", "buy_count"
    )
    return join_on(buy_counts_df, first_two_buys_df, _CAMPAIGN_KEY)
