"""Entry points for the benefit jobs, which read their tables from a data directory.

Jobs that persist results write to ``output``, which defaults to a new directory in the cluster's shared directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.aggregates import count_by
from tidemill.operators.filters import filter_equals
from tidemill.operators.joins import anti_join
from tidemill.operators.ordering import preview
from tidemill.plans.benefits import gaps, mask_reports, score_reports, scoring
from tidemill.plans.benefits.designs import cluster_designs
from tidemill.plans.benefits.imputation import compute_holdout_errors, impute_prevalence
from tidemill.plans.benefits.inputs import ScoringInputs, cast_benefit_columns
from tidemill.plans.benefits.landscape import (
    CURRENT_YEAR,
    PLAN_KEY,
    normalize_listings,
    write_listings,
)
from tidemill.plans.benefits.position_sets import find_frequent_itemsets
from tidemill.plans.benefits.programmes import (
    SSBCI,
    UF,
    VBID,
    Programme,
    with_padded_masks,
)
from tidemill.plans.benefits.weights import position_weights
from tidemill.plans.uploads.feeds import read_benefits
from tidemill.runtime import materialize, new_work_dir
from tidemill.sources.csv_files import round_trip_csv, write_csv
from tidemill.sources.parquet_files import write_table
from tidemill.sources.tables import load_table


def score_ssbci(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Weight each plan's 20 SSBCI positions by county prevalence, to compare plans within a county.

    Returns one row per county and plan for ``year``, with per-position scores and their total. Plans without benefits
    score 0. Writes ``ssbci_scores`` and ``ssbci_non_numeric_masks`` as CSV.
    """
    return _score_programme(spark, data_dir, SSBCI, year, output)


def score_uf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Weight each plan's 14 UF positions by county prevalence, to compare plans within a county.

    Returns one row per county and plan for ``year``, with per-position scores and their total. Plans without benefits
    score 0. Writes ``uf_scores`` and ``uf_non_numeric_masks`` as CSV.
    """
    return _score_programme(spark, data_dir, UF, year, output)


def score_vbid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Weight each plan's 11 VBID positions by county prevalence, to compare plans within a county.

    Returns one row per county and plan for ``year``, with per-position scores and their total. Legacy ten-position
    masks are widened first. Writes ``vbid_scores`` and ``vbid_non_numeric_masks`` as CSV.
    """
    return _score_programme(spark, data_dir, VBID, year, output)


def score_all_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Maintain a table of score totals for all three programmes, to track plans across years.

    Returns one row per county, plan and year, written to ``score_totals`` and partitioned by year. All years use
    current prevalence. If ``year`` is given, only that partition is recomputed.
    """
    inputs = ScoringInputs.from_folder(spark, data_dir)
    path = f"{output or new_work_dir(spark, 'score_totals')}/score_totals"
    return scoring.write_score_totals(inputs, path, year)


def score_by_condition(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Break down each plan's score by condition.

    Returns one row per programme, plan and condition, summed over the plan's counties. ``hit_count`` is the number of
    times the condition was counted.
    """
    return score_reports.scores_by_condition(_load_inputs(spark, data_dir, year))


def score_deduplicated_landscape(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Measure how much duplicate landscape rows inflate each plan's UF score.

    Returns one row per county and plan, with its ``listing_count`` and its score before and after deduplication.
    """
    return scoring.compare_deduplicated_scores(
        _load_inputs(spark, data_dir, year), UF
    ).drop("plan_year")


def score_input_gaps(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Find plans and counties that have a zero or missing score only because they are absent from one input.

    Returns one row per ``gap`` type and plan or county, with the number of affected input rows.
    """
    benefits = filter_equals(
        load_table(spark, data_dir, "plan_benefits"), "plan_year", year
    )
    return gaps.find_input_gaps(_load_inputs(spark, data_dir, year), benefits)


def suggest_county_spellings(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Suggest corrections for listed counties that score zero only because of a name mismatch.

    Returns one row per affected county. Matching ignores case, surrounding whitespace and a "County" suffix.
    """
    return gaps.suggest_county_corrections(_load_inputs(spark, data_dir, year))


def unweighted_positions(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Find positions that are set by plans but get no weight from the mapping sheets in any county.

    Returns one row per programme and unmapped position, with counts of the plans and benefit rows that set it.
    """
    return gaps.count_unmapped_positions(_load_inputs(spark, data_dir, year))


def vbid_shift_impact(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Measure how each plan's VBID score would change if its eleven-position masks were used as filed.

    Returns one row per listed plan that has a shifted mask, with both scores summed over its counties.
    """
    return gaps.measure_mask_padding_impact(_load_inputs(spark, data_dir, year), VBID)


def score_contributions(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Break down every score into contributions by position and condition.

    Returns one row per county, plan, programme, set position and condition. ``contribution`` is ``hits`` times the
    county's ``prevalence``. Null plan ids are preserved in this report.
    """
    return score_reports.compute_score_contributions(
        _load_inputs(spark, data_dir, year)
    )


def score_uploaded_benefits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score benefit files uploaded by analysts before they are loaded into the benefits table.

    Each file is scored separately. Returns one row per file, county, plan and year, with the same total columns as
    ``score_all_years``. Plans with no matching listing, e.g. due to an unparseable year, are counted in
    ``unlisted_plans``. Rejected files are reported in ``problems``.
    """
    output = output or new_work_dir(spark, "benefits_uploads")
    files = filter_equals(
        load_table(spark, data_dir, "uploaded_files"), "feed", "benefits"
    )
    uploaded_benefits = cast_benefit_columns(read_benefits(files).write_reports(output))
    inputs = replace(
        ScoringInputs.from_folder(spark, data_dir),
        benefits=with_padded_masks(uploaded_benefits),
    )
    uploaded_plans = count_by(uploaded_benefits, ["file_path", *PLAN_KEY])
    write_csv(
        anti_join(uploaded_plans, inputs.listings, PLAN_KEY), f"{output}/unlisted_plans"
    )
    return scoring.score_submissions(inputs)


def top_plans_per_county(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, plans: int = 3
) -> DataFrame:
    """Return the top plans in each county (three by default) by combined score across programmes.

    Ties are broken by ascending plan id, and ``plan_count`` is the number of plans ranked. Listings missing a state,
    county or plan id are excluded.
    """
    return score_reports.rank_top_plans(_load_inputs(spark, data_dir, year), plans)


def county_condition_coverage(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Compare prevalence with plan coverage, to find common conditions that few plans target.

    Returns one row per listed county and condition, with the mean ``prevalence``, the county's ``plan_count``, and the
    number of those plans that flag the condition in any programme.
    """
    return score_reports.condition_coverage(_load_inputs(spark, data_dir, year))


def county_position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of each mask position in each county, to validate the mapping workbook.

    Returns one row per county, programme and position. ``weight`` is the summed prevalence of the position's
    ``link_count`` conditions.
    """
    prevalence = load_table(spark, data_dir, "county_prevalence")
    return position_weights(load_table(spark, data_dir, "mapping_sheets"), prevalence)


def decode_benefit_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode masks into flag columns that downstream tools can filter and sum.

    Returns one row per benefit row in the three programmes, with its ``padded_mask`` and ``pos_1`` to ``pos_20``. Flags
    are null beyond the programme's width and for digits other than 0 and 1.
    """
    return mask_reports.decode_masks(_load_benefits(spark, data_dir))


def mask_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each programme's masks by frequency, before and after padding.

    Returns one row per programme, ``stage`` and mask. Comparing the stages shows how many raw variants padding merges.
    """
    return mask_reports.rank_masks(_load_benefits(spark, data_dir))


def approx_frequent_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masks that occur in about 1% or more of each programme's rows, in one pass with bounded memory.

    Returns one row per frequent padded mask, with a ``count_estimate`` and the exact ``programme_rows``.
    """
    return mask_reports.estimate_frequent_masks(_load_benefits(spark, data_dir))


def mask_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit mask formats by programme and year before scoring.

    Each row is classified as null, non-numeric, short, full width or too long, based on its significant digits.
    ``odd_digits`` counts the masks that contain a digit greater than 1.
    """
    return mask_reports.audit_mask_widths(_load_benefits(spark, data_dir))


def vbid_shifted_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List VBID masks that are shifted left by one position during scoring because of a leading zero.

    Returns one row per affected benefit row, with the mask as filed and as scored.
    """
    return mask_reports.find_shifted_masks(_load_benefits(spark, data_dir), VBID)


def benefit_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year changes in each plan's benefits.

    Returns one row per plan, programme and year that follows a year with benefits, with counts of the positions
    ``added``, ``dropped`` and ``kept``.
    """
    return mask_reports.count_yearly_changes(_load_benefits(spark, data_dir))


def frequent_position_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions that are frequently covered together.

    Returns one row per programme and position set that occurs in at least 5% of the programme's benefit rows, with
    that fraction as ``support``.
    """
    return find_frequent_itemsets(_load_benefits(spark, data_dir))


def cluster_plan_benefits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster plans into at most eight representative SSBCI designs.

    Returns one row per plan and year, with its ``flags``, ``cluster_id`` and distance from the centroid. Writes the
    centroids to ``cluster_means``.
    """
    designs = cluster_designs(_load_benefits(spark, data_dir), SSBCI)
    write_table(
        designs.means, f"{output or new_work_dir(spark, 'designs')}/cluster_means"
    )
    return designs.plans


def impute_county_prevalence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing prevalence values from each county's other conditions.

    Returns one row per county and condition, with the ``observed`` value, if any, and the ``estimate``. Writes each
    condition's holdout error to ``held_out_errors``.
    """
    imputed = materialize(
        impute_prevalence(load_table(spark, data_dir, "county_prevalence"))
    )
    write_csv(
        compute_holdout_errors(imputed),
        f"{output or new_work_dir(spark, 'imputation')}/held_out_errors",
    )
    return imputed


def stack_landscape_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reload_history: bool = False,
) -> DataFrame:
    """Combine the landscapes of all years into one table with a common schema.

    Returns one row per landscape row, written to ``listings`` and partitioned by year. The year is filled in for the
    current file. Reruns overwrite only that year's partition, unless ``reload_history`` is set.
    """
    listings = normalize_listings(load_table(spark, data_dir, "plan_landscape"))
    path = f"{output or new_work_dir(spark, 'landscape')}/listings"
    return write_listings(listings, path, reload_history=reload_history)


def stage_and_retype_benefits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the benefits through CSV, as in a file handoff, preserving every mask digit.

    Returns the rows read back from ``staged_benefits``. Empty strings and tokens such as NA become null; all other
    values are unchanged.
    """
    path = f"{output or new_work_dir(spark, 'staging')}/staged_benefits"
    return round_trip_csv(load_table(spark, data_dir, "plan_benefits"), path)


def plan_lookup(
    spark: SparkSession, data_dir: str, bid_id: str = "H10000_001_0"
) -> DataFrame:
    """Return all benefit rows for one plan, across programmes and years.

    The id must match exactly. Rows are returned unmodified.
    """
    return filter_equals(load_table(spark, data_dir, "plan_benefits"), "bid_id", bid_id)


def preview_benefits(spark: SparkSession, data_dir: str, rows: int = 2) -> DataFrame:
    """Return a deterministic preview of each programme's benefits.

    Takes the first ``rows`` rows per programme, ordered by plan, year, group and mask.
    """
    sort_keys = ["bid_id", "plan_year", "pbp_vbid_group_id", "states_mask"]
    return preview(
        load_table(spark, data_dir, "plan_benefits"),
        rows,
        sort_keys,
        within=["programme"],
    )


def _load_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_padded_masks(load_table(spark, data_dir, "plan_benefits"))


def _load_inputs(spark: SparkSession, data_dir: str, year: int) -> ScoringInputs:
    return ScoringInputs.from_folder(spark, data_dir).of_year(year)


def _score_programme(
    spark: SparkSession,
    data_dir: str,
    programme: Programme,
    year: int,
    output: str | None,
) -> DataFrame:
    inputs = ScoringInputs.from_folder(spark, data_dir)
    return scoring.run_scoring(
        inputs, programme, year, output or new_work_dir(spark, "scores")
    )
