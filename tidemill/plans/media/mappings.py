"""Readers for the two manually maintained lookup tables: the product-to-brand map and the campaign hierarchy."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_identifier
from tidemill.functions.text import trim
from tidemill.operators.columns import (
    drop_if_present,
    project,
    rename,
    trim_headers,
    trim_strings,
)
from tidemill.operators.filters import drop_blank_rows
from tidemill.plans.media.quarters import QUARTER, Quarter
from tidemill.sources.tables import Source, is_csv, open_source

log = logging.getLogger(__name__)

BRAND_NAME = "new_bda_brand_names"
PRODUCT_COLUMNS = ["map_code", BRAND_NAME]
PRODUCT_ENCODING = "latin-1"

# Maps each hierarchy column name to its header in the source file.
HIERARCHY_HEADERS = {
    "campaign_id": "campaign_id",
    "event_key": "Event_Key",
    "event_name": "Event_Name",
    "hispanic": "Hispanic",
    "campaign": "Campaign",
    "chapter": "Chapter",
    "brand_chapter": "Brand_chapter",
    "mt_brand": "MT_brand",
}
HIERARCHY_ATTRIBUTES = [name for name in HIERARCHY_HEADERS if name != "campaign_id"]

# Outdated copies of delivery columns that are still present in the hierarchy source.
STALE_HIERARCHY_COLUMNS = ["buy", "product_code_brand_name"]


def read_products(
    spark: SparkSession, source: Source, quarters: Sequence[Quarter] | None = None
) -> DataFrame:
    """Read and clean the product map, returning ``refresh_qtr``, ``product_code`` and brand name. Duplicates are kept.

    If ``quarters`` is given, filter to those quarters; a map with no quarter column applies to all of them. The code
    column may be named after its source system, provided it is the only column whose name ends in ``_code``.
    """
    products = drop_blank_rows(
        trim_headers(open_source(spark, source, "product_map", PRODUCT_ENCODING)),
        [QUARTER],
    )
    if (
        len(
            code_columns := [
                name for name in products.columns if name.endswith("_code")
            ]
        )
        == 1
    ):
        products = rename(products, {code_columns[0]: "map_code"})
    if quarters is not None:
        labels = [quarter.label for quarter in quarters]
        if QUARTER not in products.columns:
            products = products.withColumn(QUARTER, F.explode(F.lit(labels)))
        products = products.filter(F.col(QUARTER).isin(labels))
    cleaned_df = trim_strings(
        project(products, [QUARTER, *PRODUCT_COLUMNS]), keep=[QUARTER]
    )
    return rename(cleaned_df, {"map_code": "product_code"})


def read_hierarchy(
    spark: SparkSession, source: Source, include_extra_columns: bool = False
) -> DataFrame:
    """Read and clean the hierarchy, returning a non-null ``campaign_id`` and the seven attributes. Duplicates are kept.

    If ``include_extra_columns`` is set, append all other columns except the two stale ones. CSV rows with an
    unparseable ID are dropped; see ``find_malformed_hierarchy_rows``.
    """
    renamed_df = _read_and_rename_hierarchy(spark, source, include_extra_columns)
    extra_columns = [
        name for name in renamed_df.columns if name not in HIERARCHY_HEADERS
    ]
    if extra_columns and not include_extra_columns:
        log.warning(
            "the hierarchy's further columns are left out: %s", ", ".join(extra_columns)
        )
    hierarchy = project(
        renamed_df,
        [*HIERARCHY_HEADERS, *(extra_columns if include_extra_columns else [])],
    )
    if is_csv(source):
        hierarchy = hierarchy.withColumn(
            "campaign_id", parse_identifier(trim("campaign_id"))
        )
    return trim_strings(hierarchy.filter("campaign_id IS NOT NULL"))


def find_malformed_hierarchy_rows(spark: SparkSession, csv_path: str) -> DataFrame:
    """Return the raw rows of a hierarchy CSV file that are dropped because their campaign ID is not numeric."""
    df = _read_and_rename_hierarchy(spark, csv_path).filter("campaign_id IS NOT NULL")
    return df.filter(parse_identifier(trim("campaign_id")).isNull())


def _read_and_rename_hierarchy(
    spark: SparkSession, source: Source, all_columns: bool = False
) -> DataFrame:
    source_df = trim_headers(
        open_source(spark, source, "campaign_hierarchy", all_columns=all_columns)
    )
    pruned_df = drop_if_present(source_df, STALE_HIERARCHY_COLUMNS)
    return rename(
        pruned_df, {header: name for name, header in HIERARCHY_HEADERS.items()}
    )
