"""Reports on data quality issues that silently lower or distort scores. Each expects inputs for a single year."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import normalize_label
from tidemill.operators.aggregates import count_by, distinct_values, sum_all_by
from tidemill.operators.columns import with_constants
from tidemill.operators.filters import all_not_null
from tidemill.operators.joins import anti_join, join_on, semi_join
from tidemill.operators.reshape import union_by_name
from tidemill.plans.benefits.inputs import ScoringInputs
from tidemill.plans.benefits.landscape import COUNTY_KEY, PLAN_KEY
from tidemill.plans.benefits.mask_reports import find_shifted_masks
from tidemill.plans.benefits.programmes import Programme, with_padded_masks
from tidemill.plans.benefits.scoring import listing_scores, count_position_hits
from tidemill.plans.benefits.weights import POSITION_KEY, count_valid_links
from tidemill.runtime import materialize


def find_input_gaps(inputs: ScoringInputs, benefits: DataFrame) -> DataFrame:
    """Return the plans and counties that score zero or are dropped because of unmatched join keys.

    ``benefits`` holds the year's rows for all programmes, including those that scoring doesn't support.
    """
    combined = union_by_name(
        [inputs.listings.selectExpr("bid_id", "1 AS listed"), benefits.select("bid_id")]
    )
    unmatched_plans = (
        combined.groupBy("bid_id")
        .agg(F.count("listed").alias("listings"), F.count("*").alias("row_count"))
        .filter("listings IN (0, row_count)")
        .withColumn(
            "gap",
            F.expr(
                "if(listings = 0, 'benefits_without_plan', 'plan_without_benefits')"
            ),
        )
    )
    unmatched_counties = anti_join(
        count_by(inputs.listings, COUNTY_KEY),
        inputs.prevalence.filter(all_not_null(COUNTY_KEY)),
        COUNTY_KEY,
    )
    gaps = union_by_name(
        [
            unmatched_plans,
            with_constants(unmatched_counties, {"gap": "county_without_prevalence"}),
        ]
    )
    return gaps.select("gap", "bid_id", *COUNTY_KEY, "row_count")


def suggest_county_corrections(inputs: ScoringInputs) -> DataFrame:
    """Suggest matches in the prevalence table for unmatched counties, ignoring case, padding and a "County" suffix.

    ``candidates`` is the number of matches. If there are several, the first in sort order is suggested.
    """
    normalized_county = F.regexp_replace(normalize_label("county"), " COUNTY$", "")
    normalized_key = {
        "plain_state": normalize_label("state_name"),
        "plain_county": normalized_county,
    }
    known_counties = distinct_values(inputs.prevalence, *COUNTY_KEY).dropna()
    grouped_counties = known_counties.withColumns(normalized_key).groupBy(
        *normalized_key
    )
    suggestions = grouped_counties.agg(
        F.min(F.struct(*COUNTY_KEY)).alias("best"), F.count("*").alias("candidates")
    )
    unmatched_counties = anti_join(
        count_by(inputs.listings, COUNTY_KEY, "listing_count"),
        known_counties,
        COUNTY_KEY,
    )
    return join_on(
        unmatched_counties.withColumns(normalized_key),
        suggestions,
        list(normalized_key),
    ).selectExpr(
        *COUNTY_KEY,
        "listing_count",
        "best.state_name AS suggested_state",
        "best.county AS suggested_county",
        "candidates",
    )


def count_unmapped_positions(inputs: ScoringInputs) -> DataFrame:
    """Count the plans and benefit rows that flag each position with no mapping to a prevalence column."""
    by_position = count_position_hits(inputs.benefits).groupBy(*POSITION_KEY)
    position_counts = by_position.agg(
        F.count("*").alias("plan_count"), F.sum("hits").alias("benefit_rows")
    )
    return anti_join(
        position_counts,
        count_valid_links(inputs.sheets, inputs.prevalence),
        POSITION_KEY,
    )


def measure_mask_padding_impact(
    inputs: ScoringInputs, programme: Programme
) -> DataFrame:
    """Compare each affected plan's scores under its shifted and original masks, summed across counties."""
    affected_listings = semi_join(
        inputs.listings, find_shifted_masks(inputs.benefits, programme), PLAN_KEY
    )
    shifted_inputs = replace(inputs, listings=materialize(affected_listings))
    unshifted_inputs = replace(
        shifted_inputs, benefits=with_padded_masks(inputs.benefits, trust_width=True)
    )
    scenario_scores = [
        listing_scores(scenario_inputs, [programme]).selectExpr(
            "bid_id", f"score AS {score_col}"
        )
        for score_col, scenario_inputs in {
            "score_as_shifted": shifted_inputs,
            "score_as_written": unshifted_inputs,
        }.items()
    ]
    return sum_all_by(union_by_name(scenario_scores), ["bid_id"])
