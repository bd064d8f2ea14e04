"""Score breakdown and ranking reports. Each expects inputs filtered to a single year."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import total, weighted_value
from tidemill.operators.aggregates import group_sum
from tidemill.operators.columns import fill_column_nulls
from tidemill.operators.joins import join_on
from tidemill.operators.ordering import top_n_per_group
from tidemill.plans.benefits.inputs import ScoringInputs, condition_names
from tidemill.plans.benefits.landscape import COUNTY_KEY
from tidemill.plans.benefits.scoring import (
    NULL_KEY_PLACEHOLDER,
    deduplicate_listings,
    listing_scores,
    count_position_hits,
)
from tidemill.plans.benefits.weights import (
    POSITION_KEY,
    map_positions_to_conditions,
    county_prevalence,
    count_valid_links,
)
from tidemill.runtime import materialize_as_table


def _condition_hits(inputs: ScoringInputs) -> DataFrame:
    """Return one row per plan, programme and link to a non-null condition, with the linked position's ``hits``."""
    links = (
        map_positions_to_conditions(inputs.sheets)
        .filter("cms_data IS NOT NULL")
        .select(*POSITION_KEY, "cms_data")
    )
    # The number of conditions is unbounded. Materialize the links so Spark can use their size to decide on a broadcast.
    return join_on(
        count_position_hits(inputs.benefits), materialize_as_table(links), POSITION_KEY
    )


def _lookup_condition_value(array_column: str, inputs: ScoringInputs) -> Column:
    """Look up the row's condition in an array ordered like the prevalence columns. Unknown conditions return null."""
    column_position = F.array_position(
        F.lit(condition_names(inputs.prevalence)), F.col("cms_data")
    )
    return F.get(array_column, (column_position - 1).cast("int"))


def compute_score_contributions(inputs: ScoringInputs) -> DataFrame:
    """Compute the score contribution for each county, plan, set position and linked condition.

    Both sides of the join are pre-aggregated, so the much larger result needs no shuffle.
    """
    hit_keys = ["bid_id", *POSITION_KEY, "cms_data"]
    listings = deduplicate_listings(
        inputs.listings.fillna(NULL_KEY_PLACEHOLDER, COUNTY_KEY)
    )
    listing_prevalence = join_on(
        listings, county_prevalence(inputs.prevalence, "sum"), COUNTY_KEY, "left"
    )
    details = join_on(
        listing_prevalence,
        group_sum(_condition_hits(inputs), hit_keys, "hits"),
        ["bid_id"],
    ).select(
        *COUNTY_KEY,
        *hit_keys,
        F.expr("copies * hits AS hits"),
        _lookup_condition_value("prevalence", inputs).alias("prevalence"),
    )
    return details.withColumn(
        "contribution", F.coalesce(weighted_value("hits", "prevalence"), F.lit(0.0))
    )


def scores_by_condition(inputs: ScoringInputs) -> DataFrame:
    """Break down each plan's scores by condition, summed over its counties.

    The sum factors into the plan's hits for the condition times the total prevalence across its listings.
    """
    conditions = condition_names(inputs.prevalence)
    listings = inputs.listings.fillna(NULL_KEY_PLACEHOLDER, COUNTY_KEY)
    sum_exprs = ", ".join(f"sum(prevalence[{i}])" for i in range(len(conditions)))
    plan_prevalence = (
        join_on(
            listings, county_prevalence(inputs.prevalence, "sum"), COUNTY_KEY, "left"
        )
        .groupBy("bid_id")
        .agg(F.count("*").alias("listings"), F.expr(f"array({sum_exprs}) AS reach"))
    )
    condition_prevalence = _lookup_condition_value("reach", inputs)
    return (
        fill_column_nulls(
            join_on(_condition_hits(inputs), plan_prevalence, ["bid_id"]),
            "bid_id",
            NULL_KEY_PLACEHOLDER,
        )
        .groupBy("programme", "bid_id", "cms_data")
        .agg(
            F.expr("sum(hits * listings) AS hit_count"),
            total(F.col("hits") * condition_prevalence).alias("score"),
        )
    )


def condition_coverage(inputs: ScoringInputs) -> DataFrame:
    """Compare each condition's mean prevalence in a county with the number of the county's plans that target it."""
    conditions = condition_names(inputs.prevalence)
    condition_indices = range(len(conditions))
    links = F.broadcast(count_valid_links(inputs.sheets, inputs.prevalence))
    plan_targets = (
        join_on(count_position_hits(inputs.benefits), links, POSITION_KEY)
        .withColumn("place", F.array_position(F.lit(conditions), F.col("cms_data")) - 1)
        .groupBy("bid_id")
        .agg(
            F.expr(
                f"array({', '.join(f'bool_or(place = {i})' for i in condition_indices)}) AS targets"
            )
        )
    )
    listings = inputs.listings.select(*COUNTY_KEY, "bid_id").dropna().distinct()
    county_coverage = (
        join_on(listings, plan_targets, ["bid_id"], "left")
        .groupBy(*COUNTY_KEY)
        .agg(
            F.count("*").alias("plan_count"),
            F.expr(
                f"array({', '.join(f'count_if(targets[{i}])' for i in condition_indices)}) AS covering"
            ),
        )
    )
    return (
        join_on(
            county_coverage,
            county_prevalence(inputs.prevalence, "avg"),
            COUNTY_KEY,
            "left",
        )
        .select("*", F.posexplode(F.lit(conditions)).alias("place", "cms_data"))
        .withColumns(
            {
                "prevalence": F.expr("prevalence[place]"),
                "covering_plans": F.expr("covering[place]"),
            }
        )
        .select(*COUNTY_KEY, "cms_data", "prevalence", "plan_count", "covering_plans")
    )


def rank_top_plans(inputs: ScoringInputs, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` plans in each county, ranked by combined score across programmes.

    Scores are compared at six decimal places, so floating-point summation order can't affect tie-breaking.
    """
    keys = [*COUNTY_KEY, "bid_id"]
    valid_listings = inputs.listings.filter(
        " AND ".join(f"{key} != '{NULL_KEY_PLACEHOLDER}'" for key in keys)
    )
    scores = (
        listing_scores(replace(inputs, listings=valid_listings))
        .groupBy(*keys)
        .agg(F.sum("score").alias("combined_score"))
    )
    top_plans = top_n_per_group(
        scores,
        top_n,
        [F.round("combined_score", 6).desc(), "bid_id"],
        COUNTY_KEY,
        "plan_rank",
    )
    plan_counts = valid_listings.groupBy(*COUNTY_KEY).agg(
        F.count_distinct("bid_id").alias("plan_count")
    )
    ranked = join_on(top_plans, plan_counts, COUNTY_KEY)
    return ranked.select(
        *COUNTY_KEY, "plan_rank", "bid_id", "combined_score", "plan_count"
    )
