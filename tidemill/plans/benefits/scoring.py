"""County-level plan scoring.

The score for position ``i`` is the county's weight for ``i`` times the number of listing-benefit pairs in which ``i``
is set. Benefits are pre-aggregated to one profile per plan to avoid many-to-many joins, so the cost per plan scales
with the sum of its benefit rows and counties rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.masks import position_labels
from tidemill.functions.numbers import total
from tidemill.operators.aggregates import count_by
from tidemill.operators.columns import fill_nulls_with_zero, with_row_total
from tidemill.operators.filters import filter_equals
from tidemill.operators.joins import join_on
from tidemill.operators.ordering import order_by_keys
from tidemill.operators.reshape import pivot_sum
from tidemill.plans.benefits.inputs import ScoringInputs
from tidemill.plans.benefits.landscape import COUNTY_KEY, LISTING_KEY, PLAN_KEY
from tidemill.plans.benefits.mask_reports import find_non_numeric_masks
from tidemill.plans.benefits.programmes import PROGRAMMES, Programme
from tidemill.plans.benefits.weights import county_weights
from tidemill.runtime import materialize, run_concurrently
from tidemill.sources.csv_files import write_csv
from tidemill.sources.parquet_files import replace_partitions, list_partitions

# Replaces a null state, county or plan id in the output.
NULL_KEY_PLACEHOLDER = "0"


def build_plan_profiles(
    benefits: DataFrame,
    programmes: Sequence[Programme] = PROGRAMMES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate benefits to one row per plan, year and programme, with ``benefit_rows`` and per-position ``hits``.

    ``within`` lists additional grouping columns.
    """
    return (
        benefits.filter(
            F.col("programme").isin([programme.name for programme in programmes])
        )
        .groupBy(*within, *PLAN_KEY, "programme")
        .agg(
            F.count("*").alias("benefit_rows"),
            _hits_by_position(_max_width(programmes)).alias("hits"),
        )
    )


def count_position_hits(benefits: DataFrame) -> DataFrame:
    """Explode a single year's profiles into one row per plan, programme and set position, with its ``hits`` count."""
    exploded = build_plan_profiles(benefits).select(
        "bid_id", "programme", F.posexplode("hits").alias("place", "hits")
    )
    return exploded.filter("hits > 0").selectExpr(
        "bid_id", "programme", "place + 1 AS position_no", "hits"
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings so each is joined only once, recording the original row count in ``copies``."""
    return count_by(listings, LISTING_KEY, "copies")


def score_listings(
    listings: DataFrame,
    profiles: DataFrame,
    weights: DataFrame,
    programmes: Sequence[Programme] = PROGRAMMES,
    how: str = "left",
) -> DataFrame:
    """Score each listing from ``deduplicate_listings`` for every programme in which its plan has benefits.

    ``score`` includes duplicates, while ``score_once`` counts the listing once. A left join retains listings without
    benefits, with a null programme and scores of 0.
    """
    joined = join_on(listings, profiles, PLAN_KEY, how).fillna(
        NULL_KEY_PLACEHOLDER, [*COUNTY_KEY, "bid_id"]
    )
    dot_product = " + ".join(
        f"hits[{i}] * weights[{i}]" for i in range(_max_width(programmes))
    )
    weighted = join_on(joined, weights, [*COUNTY_KEY, "programme"], "left")
    scored = weighted.withColumn(
        "score_once", F.expr(f"coalesce({dot_product}, 0D)")
    ).drop("hits", "weights")
    return scored.withColumn("score", F.col("copies") * F.col("score_once"))


def listing_scores(
    inputs: ScoringInputs, programmes: Sequence[Programme] = PROGRAMMES
) -> DataFrame:
    """Build county weights and plan profiles from ``inputs``, then apply ``score_listings``."""
    weights = county_weights(inputs.sheets, inputs.prevalence, programmes)
    profiles = build_plan_profiles(inputs.benefits, programmes)
    return score_listings(
        deduplicate_listings(inputs.listings), profiles, weights, programmes
    )


def score_totals(inputs: ScoringInputs) -> DataFrame:
    """Compute all three programme totals per county, plan and year in a single pass over the inputs."""
    return _pivot_programme_totals(listing_scores(inputs), LISTING_KEY)


def score_submissions(inputs: ScoringInputs) -> DataFrame:
    """Compute score totals separately for each benefits ``file_path``, limited to the listed plans in that file."""
    weights = county_weights(inputs.sheets, inputs.prevalence)
    profiles = build_plan_profiles(inputs.benefits, within=["file_path"])
    scores = score_listings(
        deduplicate_listings(inputs.listings), profiles, weights, how="inner"
    )
    return _pivot_programme_totals(scores, ["file_path", *LISTING_KEY])


def write_score_totals(
    inputs: ScoringInputs, path: str, year: int | None = None
) -> DataFrame:
    """Score one year or all years, overwrite the corresponding partitions, and return the full table."""
    if year is not None:
        return replace_partitions(
            score_totals(inputs.of_year(year)), path, "plan_year", [year]
        )
    existing_years = list_partitions(inputs.listings.sparkSession, path, "plan_year")
    return replace_partitions(score_totals(inputs), path, "plan_year", existing_years)


def compare_deduplicated_scores(
    inputs: ScoringInputs, programme: Programme
) -> DataFrame:
    """Compare each plan's score before and after deduplicating its landscape listings."""
    grouped_scores = listing_scores(inputs, [programme]).groupBy(*LISTING_KEY)
    return grouped_scores.agg(
        F.sum("copies").alias("listing_count"),
        F.sum("score").alias("score_as_listed"),
        F.sum("score_once").alias("score_once"),
    )


def score_positions(inputs: ScoringInputs, programme: Programme) -> DataFrame:
    """Compute per-position scores, their total and the sum of the plan's group ids for each county, plan and year.

    A null plan id matches only null but is output as ``'0'``, so it may share a row with a plan whose actual id is
    ``'0'``. Both sides therefore count rows with non-null (``named``) and null (``unnamed``) ids separately, which
    allows them to be aggregated to the output keys before the join.
    """
    labels = position_labels(programme.width)
    benefits = filter_equals(inputs.benefits, "programme", programme.name)
    benefit_groups = _count_by_plan_id_presence(
        benefits, [*PLAN_KEY, "pbp_vbid_group_id", "padded_mask", "position_bits"]
    )
    group_id = F.col("pbp_vbid_group_id")
    profiles = benefit_groups.groupBy(*PLAN_KEY).agg(
        _hits_by_position(programme.width, "named").alias("named_hits"),
        _hits_by_position(programme.width, "unnamed").alias("unnamed_hits"),
        total(F.when(F.col("named") > 0, group_id)).alias("named_ids"),
        total(F.when(F.col("unnamed") > 0, group_id)).alias("unnamed_ids"),
        total(group_id).alias("all_ids"),
    )
    weights = county_weights(inputs.sheets, inputs.prevalence, [programme])
    listings = _count_by_plan_id_presence(inputs.listings, LISTING_KEY)
    scores = join_on(
        join_on(listings, profiles, PLAN_KEY, "left"), weights, COUNTY_KEY, "left"
    ).selectExpr(
        *LISTING_KEY,
        "coalesce(if(unnamed = 0, named_ids, if(named = 0, unnamed_ids, all_ids)), 0) AS pbp_vbid_group_id",
        *(
            f"coalesce(weights[{i}] * (named * named_hits[{i}] + unnamed * unnamed_hits[{i}]), 0D) AS {label}"
            for i, label in enumerate(labels)
        ),
    )
    return with_row_total(scores, labels, programme.total_column)


def run_scoring(
    inputs: ScoringInputs, programme: Programme, year: int, output: str
) -> DataFrame:
    """Compute, write and return a programme's scores for one year.

    Overwrites ``<output>/<programme>_scores`` with the scores as CSV, with a header and sorted by key.
    Benefit rows with non-numeric masks set no positions and are written to ``<output>/<programme>_non_numeric_masks``.
    For CSV inputs, numeric cells that fail to parse are written to ``<programme>_unreadable_cells``.
    """
    inputs = inputs.of_year(year)
    non_numeric_masks = find_non_numeric_masks(
        filter_equals(inputs.benefits, "programme", programme.name)
    )

    def write_scores() -> DataFrame:
        scores = materialize(score_positions(inputs, programme))
        write_csv(
            order_by_keys(scores, LISTING_KEY), f"{output}/{programme.name}_scores"
        )
        return scores

    write_tasks = [
        write_scores,
        partial(
            write_csv, non_numeric_masks, f"{output}/{programme.name}_non_numeric_masks"
        ),
    ]
    if inputs.unreadable_cells is not None:
        write_tasks.append(
            partial(
                write_csv,
                inputs.unreadable_cells,
                f"{output}/{programme.name}_unreadable_cells",
            )
        )
    return run_concurrently(non_numeric_masks.sparkSession, write_tasks)[0]


def _pivot_programme_totals(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    total_columns = {programme.name: programme.total_column for programme in PROGRAMMES}
    return pivot_sum(
        scores, keys, "programme", "score", list(total_columns)
    ).withColumnsRenamed(total_columns)


def _max_width(programmes: Sequence[Programme]) -> int:
    return max(programme.width for programme in programmes)


def _hits_by_position(width: int, row_count_expr: str = "1") -> Column:
    """Aggregate to an array holding the number of benefit rows that set each position."""
    return F.expr(
        f"array({', '.join(f'sum({row_count_expr} * getbit(position_bits, {bit}))' for bit in range(width))})"
    )


def _count_by_plan_id_presence(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows with and without a plan id, grouping by ``keys`` with nulls filled with zero."""
    filled = fill_nulls_with_zero(
        df.select(*keys, F.col("bid_id").isNotNull().alias("has_id"))
    )
    return filled.groupBy(*keys).agg(
        F.expr("count_if(has_id) AS named"), F.expr("count_if(NOT has_id) AS unnamed")
    )
