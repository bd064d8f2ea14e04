"""Profile the tables in a data directory. Each table is scanned once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.profile import distinct_profile, profile
from tidemill.operators.reshape import union_by_name
from tidemill.runtime import run_concurrently
from tidemill.sources.tables import get_table_path

JOB_INPUTS = (
    "ad_delivery",
    "product_map",
    "campaign_hierarchy",
    "plan_benefits",
    "plan_landscape",
    "mapping_sheets",
    "county_prevalence",
)
FACT_FEEDS = ("ad_delivery", "enrollment_feed")


def profile_inputs(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = JOB_INPUTS
) -> DataFrame:
    """Profile the row counts, data types and missing values of the scoring and refresh inputs.

    Returns one row per table and column. Null and NaN count as missing.
    """
    return _profile_tables(spark, data_dir, tables, profile)


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = FACT_FEEDS
) -> DataFrame:
    """Estimate column cardinality in the two large feeds to distinguish keys from categorical columns.

    Returns one row per table and column, with an exact ``filled_count`` and a ``distinct_estimate`` typically within 1%.
    """
    return _profile_tables(spark, data_dir, tables, distinct_profile)


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        # Read without a declared schema so the profile reflects the columns actually in the files.
        return summarize(spark.read.parquet(get_table_path(data_dir, name))).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_by_name(
        run_concurrently(spark, [partial(profile_table, name) for name in tables])
    )
