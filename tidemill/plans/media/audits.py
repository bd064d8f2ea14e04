"""Audits of labels and keys in the delivery data, used to correct issues in the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import normalize_label, replace_values, trim
from tidemill.operators.aggregates import (
    count_and_sum,
    distinct_values,
    sum_all_by,
    with_group_totals,
)
from tidemill.operators.components import connected_components
from tidemill.operators.joins import anti_join, join_on, semi_join
from tidemill.operators.reshape import unpivot_columns
from tidemill.plans.media.quarters import QUARTER
from tidemill.runtime import materialize

# The warehouse accepts only numeric estimate numbers.
ESTIMATE_PLACEHOLDERS = {"JAS": "999"}

# Attributes expected to have a single value per campaign.
CAMPAIGN_ATTRIBUTES = [
    "buy",
    "campaign_name",
    "campaign_objective",
    "campaign_target",
    "client_code",
    "estimate_number",
    "product_code",
]


def list_market_spellings(delivery: DataFrame) -> DataFrame:
    """List each market spelling with its normalized label and the number of spellings that share that label."""
    totals = count_and_sum(delivery, ["dma"], "impressions")
    spellings = materialize(totals.withColumn("market", normalize_label("dma")))
    spelling_counts = with_group_totals(
        spellings, ["market"], {"spelling_count": F.count("*")}
    )
    return spelling_counts.select(
        "dma", "market", "row_count", "impressions", "spelling_count"
    )


def estimate_totals(delivery: DataFrame) -> DataFrame:
    """Sum impressions by client and estimate number, after replacing placeholder estimate numbers."""
    keys = ["client_code", "estimate_number"]
    estimate_number = trim("estimate_number")
    normalized = count_and_sum(delivery, keys, "impressions").select(
        "client_code",
        replace_values(estimate_number, ESTIMATE_PLACEHOLDERS).alias("estimate_number"),
        "row_count",
        F.when(estimate_number.isin(*ESTIMATE_PLACEHOLDERS), F.col("row_count")).alias(
            "replaced_rows"
        ),
        "impressions",
    )
    return sum_all_by(normalized, keys)


def find_attribute_conflicts(delivery: DataFrame) -> DataFrame:
    """Find campaign attributes with conflicting values. A ``trimmed_count`` of 1 means only the padding differs."""
    variants = distinct_values(
        delivery.filter("campaign_id IS NOT NULL"), "campaign_id", *CAMPAIGN_ATTRIBUTES
    )
    attribute_values = unpivot_columns(
        variants, ["campaign_id"], CAMPAIGN_ATTRIBUTES, "attribute_name"
    )
    return (
        attribute_values.groupBy("campaign_id", "attribute_name")
        .agg(
            F.count_distinct("value").alias("value_count"),
            F.count_distinct(trim("value")).alias("trimmed_count"),
        )
        .filter("value_count > 1")
    )


def suggest_code_corrections(placements: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest a replacement for each missing or unmapped product code, recording the matching rule in ``basis``.

    Prefer a case-insensitive match to a mapped code (``letter_case``), then fall back to the campaign's most frequent
    mapped code that quarter (``same_campaign``). Ties go to the lowest code. Both columns are null if neither applies.
    """
    code_keys = [QUARTER, "product_code"]
    campaign_keys = [QUARTER, "campaign_id"]
    mapped_codes = distinct_values(products, *code_keys).dropna()
    trimmed = placements.withColumn("product_code", trim("product_code"))
    code_totals = materialize(sum_all_by(trimmed, [*campaign_keys, "product_code"]))

    upper_code = F.upper("product_code").alias("upper_case")
    by_case = mapped_codes.groupBy(QUARTER, upper_code).agg(
        F.min("product_code").alias("letter_case")
    )
    most_frequent_code = F.min(F.struct(-F.col("row_count"), "product_code"))[
        "product_code"
    ].alias("same_campaign")
    by_campaign = (
        semi_join(
            code_totals.filter("campaign_id IS NOT NULL"), mapped_codes, code_keys
        )
        .groupBy(*campaign_keys)
        .agg(most_frequent_code)
    )

    unmapped = anti_join(code_totals, mapped_codes, code_keys).select("*", upper_code)
    candidates = join_on(
        join_on(unmapped, by_case, [QUARTER, "upper_case"], "left"),
        by_campaign,
        campaign_keys,
        "left",
    )
    match_rules = ["letter_case", "same_campaign"]
    return candidates.select(
        *code_totals.columns,
        F.coalesce(*match_rules).alias("suggested_code"),
        F.coalesce(
            *(F.when(F.col(rule).isNotNull(), rule) for rule in match_rules)
        ).alias("basis"),
    )


def find_campaign_buy_components(delivery: DataFrame) -> DataFrame:
    """Find each quarter's connected components of campaigns linked by shared buys, excluding one-to-one pairs.

    Each campaign is linked to its buy's anchor (the lowest campaign ID) rather than to every other campaign,
    so a buy produces one edge per campaign no matter how many campaigns share it.
    """
    campaign_buys = materialize(
        distinct_values(
            delivery.filter("campaign_id IS NOT NULL"), QUARTER, "campaign_id", "buy"
        )
    )
    anchors = campaign_buys.groupBy(QUARTER, "buy").agg(
        F.min("campaign_id").alias("anchor")
    )
    edges = materialize(join_on(campaign_buys, anchors, [QUARTER, "buy"]).drop("buy"))
    roots = connected_components(edges).toDF(QUARTER, "campaign_id", "root")

    # Count each buy only at its anchor campaign to avoid double counting.
    buy_counts = edges.groupBy(QUARTER, "campaign_id").agg(
        F.expr("count_if(campaign_id = anchor) AS buys")
    )
    members = materialize(
        join_on(buy_counts, roots, [QUARTER, "campaign_id"], "left").selectExpr(
            QUARTER,
            "campaign_id",
            "coalesce(root, campaign_id) AS component_id",
            "buys",
        )
    )
    size_aggs = {"campaign_count": F.count("*"), "buy_count": F.sum("buys")}
    members_with_counts = with_group_totals(
        members, [QUARTER, "component_id"], size_aggs
    )
    return members_with_counts.filter("campaign_count > 1 OR buy_count > 1").drop(
        "buys"
    )
