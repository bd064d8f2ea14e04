"""Reports for reviewing a refresh. They are not gated by checks, and their joins never drop or duplicate impressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import total
from tidemill.functions.text import column, normalize_label, trim
from tidemill.operators.aggregates import (
    count_and_sum,
    find_duplicate_keys,
    sum_all_by,
    sum_by_non_null_keys,
    fill_missing_counts,
)
from tidemill.operators.filters import all_not_null, matches_patterns
from tidemill.operators.joins import join_on
from tidemill.operators.profile import null_counts
from tidemill.operators.reshape import pivot_sum
from tidemill.plans.media.extract import (
    AGENCY_BRANDS,
    EXCLUDED_BUYS,
    EXTRACT_KEYS,
    filter_agency_rows,
)
from tidemill.plans.media.mappings import BRAND_NAME
from tidemill.plans.media.quarters import (
    QUARTER,
    Quarter,
    assign_quarters,
    matching_quarter_labels,
    get_period_bounds,
)


def with_brand_names(df: DataFrame, products: DataFrame) -> DataFrame:
    """Trim the product code and add its minimum brand name from the quarter's product map, or null if there is none."""
    join_keys = [QUARTER, "product_code"]
    brand_lookup = (
        products.filter("product_code IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.min(BRAND_NAME).alias(BRAND_NAME))
    )
    return join_on(
        df.withColumn("product_code", trim("product_code")),
        brand_lookup,
        join_keys,
        "left",
    )


def reconcile_delivery(
    delivery: DataFrame, products: DataFrame, quarters: Sequence[Quarter]
) -> DataFrame:
    """Aggregate delivery rows by quarter and ``fate``: the first refresh rule that rejects the row, or ``kept``."""
    conditions = {
        "own_brand": matches_patterns(like=AGENCY_BRANDS, not_like={}),
        "own_buy": matches_patterns(like={}, not_like=EXCLUDED_BUYS),
        "complete": all_not_null(EXTRACT_KEYS),
    }
    flagged_df = assign_quarters(delivery, quarters).withColumns(conditions)
    totals = with_brand_names(
        count_and_sum(
            flagged_df, [QUARTER, "product_code", *conditions], "impressions"
        ),
        products,
    )
    category_expr = f"""
        CASE WHEN own_brand IS NOT TRUE THEN 'other_brand'
             WHEN own_buy IS NOT TRUE THEN 'excluded_buy'
             WHEN {BRAND_NAME} IS NULL THEN 'no_brand_name'
             WHEN NOT complete THEN 'null_key'
             ELSE 'kept' END AS fate"""
    return sum_all_by(
        totals.selectExpr(QUARTER, category_expr, "row_count", "impressions"),
        [QUARTER, "fate"],
    )


def summarize_cross_quarter_spans(
    delivery: DataFrame, quarters: Sequence[Quarter]
) -> DataFrame:
    """Aggregate the agency's delivery for date ranges that overlap the quarters but are not fully contained in any."""
    first_day, last_day = get_period_bounds(quarters)
    overlaps = (F.col("bda_end_week") >= first_day) & (
        F.col("bda_start_week") <= last_day
    )
    unassigned_df = filter_agency_rows(delivery).filter(
        overlaps & (F.size(matching_quarter_labels(quarters)) == 0)
    )
    return count_and_sum(
        unassigned_df, ["bda_start_week", "bda_end_week"], "impressions"
    )


def summarize_null_key_losses(df: DataFrame, products: DataFrame) -> DataFrame:
    """Break down each quarter's ``null_key`` rows by key column, excluding those already rejected for having no brand.

    A row with multiple null keys is counted under each column. ``recoverable_impressions`` covers the rows where this
    column is the only null key, so populating it would recover them.
    """
    null_keys_sql = ", ".join(
        f"if({key} IS NULL, '{key}', NULL)" for key in EXTRACT_KEYS
    )
    return (
        with_brand_names(df.filter(~all_not_null(EXTRACT_KEYS)), products)
        .filter(F.col(BRAND_NAME).isNotNull())
        .withColumn("null_keys", F.expr(f"array_compact(array({null_keys_sql}))"))
        .withColumn("column_name", F.explode("null_keys"))
        .groupBy(QUARTER, "column_name")
        .agg(
            F.count("*").alias("row_count"),
            total("impressions").alias("impressions"),
            total(F.when(F.size("null_keys") == 1, F.col("impressions"))).alias(
                "recoverable_impressions"
            ),
        )
    )


def count_extract_nulls(extracts: DataFrame, quarters: DataFrame) -> DataFrame:
    """Count the nulls in each column of each quarter's extract."""
    quarter_column_pairs = quarters.withColumn(
        "column_name", F.explode(F.lit([*EXTRACT_KEYS, "impressions"]))
    )
    counts = fill_missing_counts(
        null_counts(extracts, within=[QUARTER]), quarter_column_pairs
    )
    return counts.withColumnRenamed("row_count", "extract_rows").withColumn(
        "any_null", F.col("null_count") > 0
    )


def aggregate_weekly_brand_market(df: DataFrame, products: DataFrame) -> DataFrame:
    """Sum impressions by week, brand and market, including the null-key rows that a refresh drops."""
    return (
        with_brand_names(df, products)
        .groupBy(
            QUARTER,
            "bda_start_week",
            BRAND_NAME,
            normalize_label("dma").alias("market"),
        )
        .agg(
            total("impressions").alias("impressions"),
            F.count_distinct("campaign_id").alias("campaign_count"),
        )
    )


def compute_quarterly_changes(df: DataFrame, quarters: Sequence[Quarter]) -> DataFrame:
    """Compute each product's quarter-over-quarter change in impressions across consecutive ``quarters``.

    Pivoting by quarter and then unpivoting fills in missing quarters without an extra shuffle.
    """
    labels = [quarter.label for quarter in quarters]
    trimmed_df = df.withColumn("product_code", trim("product_code"))
    pivoted_df = pivot_sum(trimmed_df, ["product_code"], QUARTER, "impressions", labels)
    column_pairs = pairwise([F.lit(None).cast("bigint"), *map(column, labels)])
    quarter_structs = [
        F.struct(
            F.lit(label).alias(QUARTER),
            current.alias("impressions"),
            previous.alias("previous_impressions"),
        )
        for label, (previous, current) in zip(labels, column_pairs, strict=True)
    ]
    change = F.expr(
        "try_divide(impressions - previous_impressions, previous_impressions)"
    )
    return pivoted_df.select(
        "product_code", F.inline(F.array(*quarter_structs))
    ).withColumn("relative_change", change)


def find_double_counted_campaigns(df: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return campaigns with multiple distinct hierarchy rows and the extra impressions caused by the join fan-out."""
    duplicate_keys = find_duplicate_keys(hierarchy.distinct(), ["campaign_id"])
    campaign_totals = sum_by_non_null_keys(df, [QUARTER, "campaign_id"], "impressions")
    return join_on(campaign_totals, duplicate_keys, ["campaign_id"]).selectExpr(
        QUARTER,
        "campaign_id",
        "occurrences AS hierarchy_rows",
        "impressions",
        "impressions * (occurrences - 1) AS extra_impressions",
    )
