"""Streaming queries that replay tables from a data directory in micro-batches until all available data is processed.

Each query stores its tables and checkpoint in ``output``, which defaults to a new directory under the cluster's shared
directory. Rerunning with the same ``output`` resumes from the checkpoint and ingests new files; it fails if a
previously processed file has changed. Micro-batches are capped at ``jobs.BATCH_BYTES``, so a large table may need more
than ``batches``.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.operators.merge import LOADED_AT_COLUMN
from tidemill.plans.benefits.inputs import ScoringInputs
from tidemill.plans.benefits.landscape import CURRENT_YEAR
from tidemill.plans.benefits.programmes import with_padded_masks
from tidemill.plans.corpus.stamping import DEFAULT_NOTICE
from tidemill.plans.enrollment.facts import FEED_SCHEMA
from tidemill.plans.media.mappings import read_products
from tidemill.runtime import new_work_dir
from tidemill.sources.tables import SCHEMAS, get_table_path
from tidemill.streaming import benefits, delivery, loads
from tidemill.streaming.jobs import replay_table

BATCHES = 3

# Columns needed to identify the agency's delivery rows and assign them to a quarter.
_QUARTER_COLUMNS = ("campaign_id", "brand", "buy", "bda_start_week", "bda_end_week")


def stream_weekly_impressions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally aggregate weekly impressions by campaign and market, ahead of the batch refresh.

    Returns one row per week, campaign and normalized market, stored in ``weekly_totals``. Late-arriving rows are always
    included.
    """
    output = output or new_work_dir(spark, "weekly_impressions")
    delivery_df = _read_table_stream(
        spark,
        data_dir,
        "ad_delivery",
        output,
        batches,
        (*_QUARTER_COLUMNS, "dma", "impressions"),
    )
    return delivery.build_weekly_totals_job(delivery_df, output).catch_up()


def stream_unmapped_product_codes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Detect missing and unmapped product codes at ingestion so they can be fixed early.

    Appends the full rows to ``unmapped_rows``. Returns one row per quarter and code, with its first arrival time.
    """
    output = output or new_work_dir(spark, "unmapped_codes")
    delivery_df = _read_table_stream(spark, data_dir, "ad_delivery", output, batches)
    return delivery.build_unmapped_codes_job(
        delivery_df,
        read_products(spark, get_table_path(data_dir, "product_map")),
        output,
    ).catch_up()


def stream_campaign_buy_conflicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Detect when a campaign first fails the one-buy-per-campaign check.

    Returns one row per quarter and campaign with multiple buys, stored in ``conflicts``. ``conflict_at`` is the first
    arrival time of the campaign's second buy.
    """
    output = output or new_work_dir(spark, "buy_conflicts")
    delivery_df = _read_table_stream(
        spark,
        data_dir,
        "ad_delivery",
        output,
        batches,
        (*_QUARTER_COLUMNS, LOADED_AT_COLUMN),
    )
    return delivery.build_buy_conflicts_job(delivery_df, output).catch_up()


def stream_late_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Measure the late-arriving data missed by a refresh that runs one week after the delivery week ends.

    Returns one row per arrival date, stored in ``late_delivery``, with the late row count and maximum delay.
    """
    output = output or new_work_dir(spark, "late_delivery")
    delivery_df = _read_table_stream(
        spark,
        data_dir,
        "ad_delivery",
        output,
        batches,
        ("bda_end_week", "impressions", LOADED_AT_COLUMN),
    )
    return delivery.build_late_delivery_job(delivery_df, output).catch_up()


def stream_benefit_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute provisional benefit scores during the filing season.

    Returns one row per programme, county and plan that has filed so far, stored in ``scores``. Once all rows are
    processed, the scores match the batch totals.
    """
    output = output or new_work_dir(spark, "benefit_scores")
    benefits_df = with_padded_masks(
        _read_table_stream(spark, data_dir, "plan_benefits", output, batches)
    )
    inputs = replace(ScoringInputs.from_folder(spark, data_dir), benefits=benefits_df)
    return benefits.build_county_scores_job(inputs.of_year(year), output).catch_up()


def stream_enrollment_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the enrollment feed into the fact and quarantine tables.

    Each micro-batch is loaded as in ``load_enrollment_fact``. Returns one row per arrival date, with counts computed
    from the stored tables.
    """
    output = output or new_work_dir(spark, "enrollment_load")
    feed_df = replay_table(
        spark,
        get_table_path(data_dir, "enrollment_feed"),
        FEED_SCHEMA,
        f"{output}/inbox",
        batches,
    )
    return loads.build_enrollment_load_job(feed_df, output).catch_up()


def stream_stamp_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    notice: str = DEFAULT_NOTICE,
) -> DataFrame:
    """Stamp new files with ``notice`` as they are added to the corpus.

    Each file is processed as in ``stamp_corpus`` and appended exactly once to ``stamped_files``, which is returned.
    """
    output = output or new_work_dir(spark, "stamped_files")
    stamped_df = loads.build_corpus_stamping_job(
        _read_table_stream(spark, data_dir, "source_files", output, batches),
        notice,
        output,
    ).catch_up()
    return stamped_df.select("file_path", "status", "new_text")


def _read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: str,
    batches: int,
    columns: Collection[str] = (),
) -> DataFrame:
    """Stream a table using its declared schema, pruned to ``columns`` if specified."""
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[table])
            if field.name in columns or not columns
        ]
    )
    return replay_table(
        spark, get_table_path(data_dir, table), schema, f"{output}/inbox", batches
    )
