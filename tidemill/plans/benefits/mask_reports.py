"""Reports that profile benefit masks. Each expects benefit rows with padded masks, from ``with_padded_masks``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.masks import canonical_digits, is_numeric_mask, raw_digits
from tidemill.operators.aggregates import count_by, value_counts
from tidemill.operators.columns import decode_positions
from tidemill.operators.filters import all_not_null, filter_equals
from tidemill.operators.ordering import number_rows
from tidemill.operators.reshape import unpivot_columns
from tidemill.plans.benefits.landscape import PLAN_KEY
from tidemill.plans.benefits.programmes import MAX_WIDTH, Programme

BENEFIT_KEY = ["bid_id", "programme", "plan_year", "pbp_vbid_group_id"]


def decode_masks(benefits: DataFrame) -> DataFrame:
    """Decode each mask into one flag column per position. Positions beyond the programme's width are null."""
    masks = benefits.select(
        *BENEFIT_KEY, "padded_mask", F.left("padded_mask", "width").alias("positions")
    )
    return decode_positions(masks, "positions", MAX_WIDTH).drop("positions")


def find_non_numeric_masks(benefits: DataFrame) -> DataFrame:
    """Return the benefit rows whose mask is a non-numeric string."""
    return benefits.filter(~is_numeric_mask("states_mask")).select(
        *BENEFIT_KEY, "states_mask"
    )


def rank_masks(benefits: DataFrame) -> DataFrame:
    """Rank each programme's masks by frequency at two stages: ``raw`` (as filed) and ``padded`` (as scored)."""
    stages = benefits.selectExpr(
        "programme", "coalesce(states_mask, '0') AS raw", "padded_mask AS padded"
    )
    masks = unpivot_columns(
        stages, ["programme"], ["raw", "padded"], "stage", "mask_text"
    )
    mask_counts = value_counts(masks, "mask_text", within=["programme", "stage"])
    return number_rows(
        mask_counts,
        [F.desc("row_count"), "mask_text"],
        "frequency_rank",
        within=["programme", "stage"],
    )


def estimate_frequent_masks(
    benefits: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find masks that occur in at least ``min_support`` of a programme's rows, using a fixed-size frequent-items sketch.

    The frequency error is below 10% of ``min_support``. Masks down to 75% of ``min_support`` are also returned, to
    avoid false negatives.
    """
    threshold = 0.75 * min_support
    sketch = F.expr(
        f"approx_top_k(padded_mask, {int(2 / min_support)}, {int(20 / min_support)})"
    )
    return (
        benefits.groupBy("programme")
        .agg(sketch.alias("masks"), F.count("*").alias("programme_rows"))
        .select(
            "programme",
            F.inline("masks").alias("padded_mask", "count_estimate"),
            "programme_rows",
        )
        .filter(F.col("count_estimate") >= threshold * F.col("programme_rows"))
    )


def audit_mask_widths(benefits: DataFrame) -> DataFrame:
    """Count null, non-numeric, short, full-width, overlong and non-binary masks per programme and year."""
    mask_counts = count_by(
        benefits, ["programme", "plan_year", "width", "states_mask"]
    ).withColumn(
        "digits",
        F.when(is_numeric_mask("states_mask"), canonical_digits("states_mask")),
    )
    predicates = {
        "row_count": "true",
        "null_masks": "states_mask IS NULL",
        "non_numeric": "states_mask IS NOT NULL AND digits IS NULL",
        "short_masks": "length(digits) < width",
        "full_width": "length(digits) = width",
        "too_long": "length(digits) > width",
        "odd_digits": "digits RLIKE '[2-9]'",
    }
    count_exprs = [
        F.expr(f"sum(if({predicate}, row_count, 0)) AS {name}")
        for name, predicate in predicates.items()
    ]
    return mask_counts.groupBy("programme", "plan_year").agg(*count_exprs)


def find_shifted_masks(benefits: DataFrame, programme: Programme) -> DataFrame:
    """Return the full-width masks that are shifted left during padding because they have a leading zero."""
    diff_exprs = (
        f"int(substring(written_mask, {position}, 1) != substring(scored_mask, {position}, 1))"
        for position in range(1, programme.width + 1)
    )
    return (
        filter_equals(benefits, "programme", programme.name)
        .withColumns(
            {
                "written_mask": raw_digits("states_mask"),
                "scored_mask": F.col("padded_mask"),
            }
        )
        .filter(
            (F.length("written_mask") == programme.width)
            & (F.col("written_mask") != F.col("scored_mask"))
        )
        .select(*PLAN_KEY, "pbp_vbid_group_id", "written_mask", "scored_mask")
        .withColumn("positions_changed", F.expr(" + ".join(diff_exprs)))
    )


def count_yearly_changes(benefits: DataFrame) -> DataFrame:
    """Count the positions added, dropped and kept year over year, for each plan that filed in both years.

    Each row is emitted for its own year and again as the next year's baseline, so only one shuffle is needed.
    """
    stacked_bits = benefits.filter(all_not_null(PLAN_KEY)).selectExpr(
        "bid_id",
        "programme",
        "stack(2, bigint(plan_year), position_bits, NULL, plan_year + 1L, NULL, position_bits) AS (year, now, before)",
    )
    yearly_bits = stacked_bits.groupBy("bid_id", "programme", "year").agg(
        F.bit_or("now").alias("now"), F.bit_or("before").alias("before")
    )
    return yearly_bits.filter(all_not_null(["now", "before"])).selectExpr(
        "bid_id",
        "programme",
        "int(year) AS plan_year",
        "bit_count(now & ~before) AS added",
        "bit_count(before & ~now) AS dropped",
        "bit_count(now & before) AS kept",
    )
