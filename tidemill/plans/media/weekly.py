"""Build the output of a refresh: cleaned weekly impressions enriched with brand name and campaign hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tidemill.functions.numbers import total
from tidemill.functions.text import column, normalize_label
from tidemill.operators.aggregates import (
    count_and_sum,
    reaggregate_measures,
    partitioned_sum,
    fill_missing_counts,
)
from tidemill.operators.columns import (
    drop_if_present,
    project,
    rename,
    trim_strings,
    with_constants,
)
from tidemill.operators.filters import all_not_null
from tidemill.operators.joins import enrich_lookup, join_on
from tidemill.operators.quality import exception_report
from tidemill.operators.reshape import union_by_name
from tidemill.plans.media.extract import CAMPAIGN_WEEK, EXTRACT_KEYS
from tidemill.plans.media.mappings import (
    BRAND_NAME,
    HIERARCHY_ATTRIBUTES,
    HIERARCHY_HEADERS,
)
from tidemill.plans.media.quarters import QUARTER

# Distinguishes these impressions from those of other media in the warehouse.
TACTIC = "DCM"

_CONSTANT_COLUMNS = ["tactic", QUARTER]
_PUBLISHED_COLUMNS = [
    *sorted([*EXTRACT_KEYS, BRAND_NAME]),
    "impressions",
    *HIERARCHY_ATTRIBUTES,
    *_CONSTANT_COLUMNS,
]
_COLUMN_TYPES = {
    "bda_end_week": DateType,
    "bda_start_week": DateType,
    "campaign_id": LongType,
    "impressions": LongType,
}
PUBLISHED_SCHEMA = StructType(
    [
        StructField(name, _COLUMN_TYPES.get(name, StringType)())
        for name in _PUBLISHED_COLUMNS
    ]
)


def weekly_rows(
    rows: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Clean the output of ``filter_quarter_rows``, aggregate by week, and join the brand name and hierarchy.

    Cleaning runs first so the wide rows are aggregated only once. Totals with a null key are retained for loss
    reporting, but are flagged ``_complete`` only if ``keep_null_keys`` is set. The join fans out for campaigns with
    multiple hierarchy rows, and all copies but one are flagged ``_doubled``. Extra hierarchy columns whose names
    collide get the suffix ``_y``, unless they collide with one of the two constant columns, which replace them.
    """
    cleaned_df = trim_strings(
        rows.select(QUARTER, *EXTRACT_KEYS, "impressions"), keep=[QUARTER, "dma"]
    ).withColumns({"dma": normalize_label("dma"), "_delivery_rows": F.lit(1)})
    totals_df = partitioned_sum(
        cleaned_df, [QUARTER, *EXTRACT_KEYS], CAMPAIGN_WEEK, _sum_measures
    )
    flagged_df = totals_df.withColumn(
        "_complete", all_not_null(EXTRACT_KEYS) | F.lit(keep_null_keys)
    )
    enriched_df = enrich_lookup(flagged_df, products, [QUARTER, "product_code"])
    # Null out the join key of incomplete rows so that hierarchy fan-out can't inflate the reported loss.
    keyed_df = enriched_df.withColumn(
        "campaign_id", F.when(F.col("_complete"), F.col("campaign_id"))
    )

    extra_columns = [
        name for name in hierarchy.columns if name not in HIERARCHY_HEADERS
    ]
    lookup_df = drop_if_present(
        hierarchy.distinct(),
        [name for name in extra_columns if name.lower() in _CONSTANT_COLUMNS],
    )
    lookup_df = rename(
        lookup_df,
        {
            name: f"{name}_y"
            for name in extra_columns
            if name.lower() in _PUBLISHED_COLUMNS
        },
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy(
        *map(column, lookup_df.columns)
    )
    lookup_df = lookup_df.withColumn(
        "_doubled", F.row_number().over(campaign_window) > 1
    )
    return with_constants(
        join_on(keyed_df, lookup_df, ["campaign_id"], "left"), {"tactic": TACTIC}
    )


def select_publishable_rows(weekly_df: DataFrame) -> DataFrame:
    """Select the published columns of complete ``weekly_rows``, with extra columns before the two constant columns.

    A delivery column gets the suffix ``_x`` if the hierarchy has a column of the same name.
    """
    extra_columns = [
        name
        for name in weekly_df.columns
        if name not in (*_PUBLISHED_COLUMNS, "_delivery_rows", "_complete", "_doubled")
    ]
    collisions = {
        name.lower().removesuffix("_y") for name in extra_columns if name.endswith("_y")
    } - set(HIERARCHY_HEADERS)
    complete_df = project(
        weekly_df.filter("_complete"),
        [
            *_PUBLISHED_COLUMNS[: -len(_CONSTANT_COLUMNS)],
            *extra_columns,
            *_CONSTANT_COLUMNS,
        ],
    )
    return rename(
        complete_df,
        {name: f"{name}_x" for name in collisions.intersection(_PUBLISHED_COLUMNS)},
    )


def reconcile_quarter_totals(
    weekly_df: DataFrame, placements_df: DataFrame, nullable_columns: Sequence[str]
) -> DataFrame:
    """Reconcile each quarter's ``weekly_rows`` against the delivery totals in ``placements_df``.

    Published totals equal delivered totals, minus null-key losses, plus duplicates from the hierarchy join. The two
    inputs come from separate scans, and ``as_checked`` is true when they agree. ``null_counts`` holds the number of
    nulls among published rows for each of ``nullable_columns``.
    """
    is_complete = F.col("_complete")
    is_dropped = ~F.col("_complete")
    is_duplicate = F.col("_doubled").eqNullSafe(True)
    combined_df = union_by_name(
        [
            weekly_df,
            placements_df.selectExpr(
                QUARTER, "row_count AS _checked_rows", "impressions AS _checked"
            ),
        ]
    )
    row_counts_match = total(F.when(~is_duplicate, F.col("_delivery_rows"))) == total(
        "_checked_rows"
    )
    impressions_match = total(F.when(~is_duplicate, F.col("impressions"))) == total(
        "_checked"
    )
    null_counts = [
        F.count_if(is_complete & column(name).isNull()).alias(name)
        for name in nullable_columns
    ]
    return combined_df.groupBy(QUARTER).agg(
        F.count_if(is_complete).alias("published_rows"),
        total(F.when(is_complete, F.col("impressions"))).alias("published_impressions"),
        F.count_if(is_complete & F.col("event_key").isNull()).alias("exception_rows"),
        total(F.when(is_dropped, F.col("_delivery_rows"))).alias("lost_rows"),
        total(F.when(is_dropped, F.col("impressions"))).alias("lost_impressions"),
        total(F.when(is_duplicate, F.col("impressions"))).alias("doubled_impressions"),
        F.struct(*null_counts).alias("null_counts"),
        (row_counts_match & impressions_match).alias("as_checked"),
    )


def get_nullable_columns(weekly_df: DataFrame, keep_null_keys: bool) -> list[str]:
    """Return the nullable published columns: the hierarchy columns, plus the keys if ``keep_null_keys`` is set."""
    non_nullable = {
        "impressions",
        BRAND_NAME,
        *_CONSTANT_COLUMNS,
        *([] if keep_null_keys else EXTRACT_KEYS),
    }
    return [
        name
        for name in weekly_df.columns
        if name not in non_nullable and not name.startswith("_")
    ]


def build_null_report(published_df: DataFrame, quarters: DataFrame) -> DataFrame:
    """Count the rows, impressions and campaigns affected by nulls, per published column and quarter in ``quarters``."""
    column_names = _PUBLISHED_COLUMNS[: -len(_CONSTANT_COLUMNS)]
    is_null = F.array(*(F.col(name).isNull() for name in column_names)).alias("is_null")
    null_patterns_df = count_and_sum(
        published_df.select("*", is_null),
        [QUARTER, "campaign_id", "is_null"],
        "impressions",
    )
    exploded_df = null_patterns_df.select(
        QUARTER,
        "campaign_id",
        "row_count",
        "impressions",
        F.inline(F.arrays_zip(F.lit(column_names).alias("column_name"), "is_null")),
    )
    counts_df = exploded_df.groupBy(QUARTER, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        total(F.when(F.col("is_null"), F.col("row_count"))).alias("null_count"),
        total(F.when(F.col("is_null"), F.col("impressions"))).alias("null_impressions"),
        F.count_distinct(F.when(F.col("is_null"), F.col("campaign_id"))).alias(
            "null_campaigns"
        ),
    )
    return fill_missing_counts(
        counts_df, quarters.withColumn("column_name", F.explode(F.lit(column_names)))
    )


def exceptions(published_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return published rows whose campaign has no event key, with the columns the hierarchy maintainers need."""
    report_columns = [
        "product_code_brand_name",
        "campaign_id",
        "buy",
        *HIERARCHY_ATTRIBUTES,
        *extra_columns,
    ]
    return exception_report(published_df, "event_key", report_columns)


def _sum_measures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = ["impressions", "_delivery_rows"]
    return reaggregate_measures(
        project(rows, [*keys, *measures]), measures, keep_null_keys=True
    )
