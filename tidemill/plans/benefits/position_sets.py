"""Frequent itemset mining over the mask positions of benefit groups.

Benefit rows are scanned once and aggregated to counts per distinct mask. Downstream table sizes are then bounded
by the number of possible masks, regardless of the number of benefit rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by, group_sum
from tidemill.operators.joins import join_on
from tidemill.plans.benefits.programmes import MAX_WIDTH
from tidemill.runtime import materialize

_POSITIONS_PER_STEP = 5


def find_frequent_itemsets(
    benefits: DataFrame, min_support: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Return all non-empty position sets whose exact support within a programme is at least ``min_support``."""
    mask_counts = materialize(count_by(benefits, ["programme", "position_bits"]))
    programme_totals = mask_counts.groupBy("programme").agg(
        F.sum("row_count").alias("programme_rows")
    )
    itemsets = join_on(mask_counts, programme_totals, ["programme"])
    for first_bit in range(0, MAX_WIDTH, _POSITIONS_PER_STEP):
        itemsets = _extend_itemsets(itemsets, first_bit, min_support)
    return itemsets.filter("position_bits != 0").selectExpr(
        "programme",
        f"array_join(filter(sequence(1, {MAX_WIDTH}), i -> getbit(position_bits, i - 1) = 1), ',') AS position_set",
        "bit_count(position_bits) AS set_size",
        "row_count",
        "row_count / programme_rows AS support",
    )


def _extend_itemsets(
    itemsets: DataFrame, first_bit: int, min_support: Fraction
) -> DataFrame:
    """Extend each candidate itemset with every subset of the mask's set bits in the next batch of positions.

    In ``position_bits``, the bits below ``first_bit`` encode the candidate and the rest are the unprocessed part
    of the mask. Candidates below ``min_support`` are pruned, because none of their supersets can be frequent.
    """
    step_mask = (2**_POSITIONS_PER_STEP - 1) << first_bit
    subsets = F.expr(f"explode(sequence(0, {step_mask}, {1 << first_bit}))")
    candidates = (
        itemsets.withColumn("subset", subsets)
        .filter("position_bits & subset = subset")
        .withColumn("position_bits", F.expr(f"position_bits & ~{step_mask} | subset"))
        .withColumn(
            "chosen", F.col("position_bits") % (1 << first_bit + _POSITIONS_PER_STEP)
        )
        .repartition("programme", "chosen")
    )
    counts = group_sum(
        candidates,
        ["programme", "chosen", "position_bits", "programme_rows"],
        "row_count",
    )
    support_count = F.sum("row_count").over(Window.partitionBy("programme", "chosen"))
    is_frequent = (
        support_count * min_support.denominator
        >= F.col("programme_rows") * min_support.numerator
    )
    return (
        counts.withColumn("is_frequent", is_frequent)
        .filter("is_frequent")
        .drop("chosen", "is_frequent")
    )
