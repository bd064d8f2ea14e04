"""Update plan scores incrementally as benefit rows arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tidemill.operators.aggregates import sum_all_by
from tidemill.plans.benefits.inputs import ScoringInputs
from tidemill.plans.benefits.landscape import COUNTY_KEY, PLAN_KEY
from tidemill.plans.benefits.scoring import (
    deduplicate_listings,
    build_plan_profiles,
    score_listings,
)
from tidemill.plans.benefits.weights import county_weights
from tidemill.runtime import materialize_as_table, run_concurrently
from tidemill.sources.versioned import MergeOnReadTable
from tidemill.streaming.jobs import StreamJob, upsert_running_totals

_SCORE_KEY = ["programme", *COUNTY_KEY, "bid_id"]
_SCORE_SCHEMA = "programme string, state_name string, county string, bid_id string, pair_count bigint, score double"


def build_county_scores_job(inputs: ScoringInputs, output_dir: str) -> StreamJob:
    """Build a job that maintains each plan's county scores. ``inputs`` covers one year, with benefits as a stream.

    A score is a sum over benefit rows, so each micro-batch is scored independently and added to the stored scores.
    Listings and weights are computed once, at startup.
    """
    spark = inputs.listings.sparkSession
    static_dfs = [
        deduplicate_listings(inputs.listings),
        county_weights(inputs.sheets, inputs.prevalence),
    ]
    listings_df, weights_df = run_concurrently(
        spark, [partial(materialize_as_table, df) for df in static_dfs]
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = score_listings(
            listings_df, build_plan_profiles(batch_df), weights_df, how="inner"
        )
        return scored_df.selectExpr(
            *_SCORE_KEY, "copies * benefit_rows AS pair_count", "score"
        )

    table = MergeOnReadTable(
        spark,
        f"{output_dir}/scores",
        _SCORE_SCHEMA,
        partial(sum_all_by, keys=_SCORE_KEY),
    )
    benefits_df = inputs.benefits.select(*PLAN_KEY, "programme", "position_bits")
    return StreamJob(
        upsert_running_totals(benefits_df, score_batch, table), output_dir, table.read
    )
