"""Approximate aggregates of ``filter_quarter_rows`` output, using sketches whose size doesn't grow with data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import normalize_label
from tidemill.operators.filters import all_not_null
from tidemill.operators.profile import SKETCH_PRECISION
from tidemill.plans.media.quarters import QUARTER

ALL_QUARTERS = "ALL"

# The relative rank error of a quantile within its group is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def build_market_sketches(df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of campaign IDs for each market and quarter."""
    return (
        df.filter(all_not_null(["dma", "campaign_id"]))
        .groupBy(normalize_label("dma").alias("market"), QUARTER)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("campaign_id", SKETCH_PRECISION).alias("campaigns"),
        )
    )


def estimate_campaigns_per_market(sketches: DataFrame) -> DataFrame:
    """Estimate each market's distinct campaign count per quarter and across all quarters, using only the sketches."""
    return (
        sketches.withColumn(QUARTER, F.explode(F.array(QUARTER, F.lit(ALL_QUARTERS))))
        .groupBy("market", QUARTER)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("campaigns")).alias(
                "campaign_estimate"
            ),
        )
    )


def estimate_impression_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of impressions per row, by quarter and channel."""
    stats_df = (
        df.filter("impressions IS NOT NULL")
        .groupBy(QUARTER, "media_channel")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "impressions", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("impressions").alias("max_impressions"),
        )
    )
    quantile_exprs = [
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    ]
    return stats_df.selectExpr(
        QUARTER, "media_channel", "value_count", *quantile_exprs, "max_impressions"
    )
