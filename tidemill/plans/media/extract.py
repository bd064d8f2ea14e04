"""Filter the delivery facts to the agency's rows and build the two base aggregates used downstream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators.aggregates import group_sum, partitioned_sum
from tidemill.operators.filters import filter_patterns, within_period
from tidemill.plans.media.quarters import (
    HISTORY,
    QUARTER,
    Quarter,
    assign_quarters,
    parse_period,
)
from tidemill.sources.csv_files import read_csv
from tidemill.sources.tables import SCHEMAS, Source, is_csv, open_source

# Agency brands are identified by suffix. Buys made through these two platforms are reported elsewhere.
AGENCY_BRANDS = {"brand": ["%OMD"]}
EXCLUDED_BUYS = {"buy": ["%BidManager%", "%DART%"]}

# Grouping keys used to aggregate impressions into an extract.
EXTRACT_KEYS = [
    "dma",
    "campaign_id",
    "buy",
    "bda_start_week",
    "bda_end_week",
    "client_code",
    "product_code",
    "fiscal_year",
    "quarter_month",
    "campaign_name",
    "media_channel",
    "media_subchannel",
    "campaign_objective",
    "campaign_target",
    "estimate_description",
    "estimate_number",
    "product_code_brand_name",
]

# Partition keys for shuffling full rows: they are cheap to count, and rows that share them compress well together.
CAMPAIGN_WEEK = ["campaign_id", "bda_start_week"]


def read_delivery(
    spark: SparkSession, source: Source, start_date: date, end_date: date
) -> DataFrame:
    """Read the delivery facts. A SQL source can use the ``:start_date`` and ``:end_date`` parameters."""
    if is_csv(source):
        schema = StructType.fromDDL(SCHEMAS["ad_delivery"])
        return read_csv(
            spark,
            source,
            {field.name: field.dataType.simpleString() for field in schema},
        )
    return open_source(
        spark,
        source,
        "ad_delivery",
        parameters={"start_date": start_date, "end_date": end_date},
    )


def filter_agency_rows(delivery: DataFrame) -> DataFrame:
    """Filter to the agency's own buys. Brand and buy are matched untrimmed, and a null in either drops the row."""
    return filter_patterns(delivery, like=AGENCY_BRANDS, not_like=EXCLUDED_BUYS)


def filter_quarter_rows(
    delivery: DataFrame, quarters: Sequence[Quarter] = HISTORY
) -> DataFrame:
    """Filter to the agency's rows in the given quarters and add the ``refresh_qtr`` column."""
    return assign_quarters(filter_agency_rows(delivery), quarters)


def sum_impressions(delivery: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum impressions into an extract, grouped by ``keys``: the ``EXTRACT_KEYS`` plus any extra label columns."""
    return partitioned_sum(
        delivery, keys, CAMPAIGN_WEEK, partial(group_sum, measure="impressions")
    )


def build_extract(
    spark: SparkSession, source: Source, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Sum the agency's impressions for a period, grouped by the raw values of ``EXTRACT_KEYS``."""
    period = parse_period(start_date, end_date)
    delivery = within_period(
        read_delivery(spark, source, *period), "bda_start_week", "bda_end_week", *period
    )
    return sum_impressions(filter_agency_rows(delivery), EXTRACT_KEYS)


def build_quarterly_extracts(delivery: DataFrame) -> DataFrame:
    """Build the extract for each quarter in the output of ``filter_quarter_rows``."""
    return sum_impressions(delivery, [QUARTER, *EXTRACT_KEYS])


def placements(delivery: DataFrame) -> DataFrame:
    """Aggregate ``filter_quarter_rows`` output to one row per quarter, campaign, buy and product code, all untrimmed.

    The checks need only these columns, so they share this narrow scan, and a quarter that fails them skips the
    cost of building the wide extract.
    """
    keys = [QUARTER, "campaign_id", "product_code", "buy"]
    return delivery.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.sum("impressions").alias("impressions")
    )
