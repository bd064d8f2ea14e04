"""Normalize and write the plan landscape, which lists the plans sold in each county and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.columns import fill_column_nulls, project, rename
from tidemill.operators.filters import filter_equals
from tidemill.sources.parquet_files import replace_partitions, list_partitions

CURRENT_YEAR = 2024

COUNTY_KEY = ["state_name", "county"]
PLAN_KEY = ["bid_id", "plan_year"]
LISTING_KEY = [*COUNTY_KEY, *PLAN_KEY]


def normalize_listings(
    landscape: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Align the landscape's join keys with the benefits table.

    The current file has no year, so null years default to ``current_year``.
    """
    return project(
        fill_column_nulls(
            rename(landscape, {"key_segment1": "bid_id"}), "plan_year", current_year
        ),
        LISTING_KEY,
    )


def write_listings(
    listings: DataFrame,
    path: str,
    current_year: int = CURRENT_YEAR,
    reload_history: bool = False,
) -> DataFrame:
    """Overwrite the current year's partition and return the full table, which is partitioned by year.

    Other years are backfilled only if the current year's partition doesn't exist yet or ``reload_history`` is set.
    """
    existing_years = set(list_partitions(listings.sparkSession, path, "plan_year"))
    if reload_history or str(current_year) not in existing_years:
        history = listings.filter(F.col("plan_year") != current_year)
        replace_partitions(
            history, path, "plan_year", existing_years - {str(current_year)}
        )
    return replace_partitions(
        filter_equals(listings, "plan_year", current_year),
        path,
        "plan_year",
        [current_year],
    )
