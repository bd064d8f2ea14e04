"""County-level mask position weights, computed as the summed prevalence of each position's mapped conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.masks import position_labels
from tidemill.functions.numbers import weighted_value
from tidemill.functions.text import quote_name
from tidemill.operators.aggregates import count_by, group_sum, sum_by_non_null_keys
from tidemill.operators.columns import fill_column_nulls
from tidemill.operators.filters import all_not_null, filter_equals
from tidemill.operators.joins import join_on
from tidemill.operators.reshape import pivot_sum, union_by_name, unpivot_non_id_columns
from tidemill.plans.benefits.inputs import condition_names
from tidemill.plans.benefits.landscape import COUNTY_KEY
from tidemill.plans.benefits.programmes import (
    CONDITION_SHEET,
    MAX_WIDTH,
    PROGRAMMES,
    Programme,
    filter_programmes,
)

POSITION_KEY = ["programme", "position_no"]


def map_positions_to_conditions(
    sheets: DataFrame, programmes: Sequence[Programme] = PROGRAMMES
) -> DataFrame:
    """Join the programme sheets to the condition sheet, returning one row per position-to-condition link.

    Duplicate sheet rows produce duplicate links. ``cms_data`` is null if the condition sheet has no name for ``idx``.
    """
    position_no = F.array_position(
        F.lit(position_labels(MAX_WIDTH)), F.col("pos_add_ben")
    ).cast("int")
    positions = (
        filter_programmes(sheets.withColumnRenamed("sheet", "programme"), programmes)
        .filter(position_no.between(1, F.col("width")))
        .select("programme", "pos_add_ben", position_no.alias("position_no"), "idx")
    )
    conditions = filter_equals(sheets, "sheet", CONDITION_SHEET).select(
        "idx", "cms_data"
    )
    return join_on(positions, conditions, ["idx"], "left")


def count_valid_links(
    sheets: DataFrame,
    prevalence: DataFrame,
    programmes: Sequence[Programme] = PROGRAMMES,
) -> DataFrame:
    """Compute ``link_count`` for each pair of position and prevalence column linked in the sheets.

    The result has at most one row per pair regardless of the sheets' contents, so it is safe to broadcast.
    """
    links = map_positions_to_conditions(sheets, programmes).filter(
        F.col("cms_data").isin(condition_names(prevalence))
    )
    return count_by(links, [*POSITION_KEY, "pos_add_ben", "cms_data"], "link_count")


def unpivot_prevalence(prevalence: DataFrame) -> DataFrame:
    """Unpivot the condition columns, converting NaN to null. Rows with a null county key never match and are dropped."""
    return unpivot_non_id_columns(
        prevalence.filter(all_not_null(COUNTY_KEY)),
        COUNTY_KEY,
        "cms_data",
        "prevalence",
    )


def county_prevalence(prevalence: DataFrame, agg_func: str) -> DataFrame:
    """Aggregate each county's rows with ``sum`` or ``avg`` into one ``prevalence`` array, in column order."""
    agg_exprs = (
        f"{agg_func}(nanvl(double({quote_name(name)}), NULL))"
        for name in condition_names(prevalence)
    )
    by_county = prevalence.filter(all_not_null(COUNTY_KEY)).groupBy(*COUNTY_KEY)
    return by_county.agg(F.expr(f"array({', '.join(agg_exprs)}) AS prevalence"))


def _join_prevalence_to_links(prevalence: DataFrame, links: DataFrame) -> DataFrame:
    """Join each prevalence value to the positions linked to its condition and compute the ``weight`` it contributes."""
    linked_prevalence = join_on(
        unpivot_prevalence(prevalence), F.broadcast(links), ["cms_data"]
    )
    return linked_prevalence.withColumn(
        "weight", weighted_value("prevalence", "link_count")
    )


def county_weights(
    sheets: DataFrame,
    prevalence: DataFrame,
    programmes: Sequence[Programme] = PROGRAMMES,
) -> DataFrame:
    """Return an array of position ``weights`` for each county and programme.

    Pivoting this small side of the join avoids unpivoting the large side into one row per position.
    """
    labels = position_labels(max(programme.width for programme in programmes))
    linked_prevalence = _join_prevalence_to_links(
        prevalence, count_valid_links(sheets, prevalence, programmes)
    )
    pivoted = pivot_sum(
        linked_prevalence, [*COUNTY_KEY, "programme"], "pos_add_ben", "weight", labels
    )
    return pivoted.select(*COUNTY_KEY, "programme", F.array(*labels).alias("weights"))


def position_weights(sheets: DataFrame, prevalence: DataFrame) -> DataFrame:
    """Return the weight and link count of every position in every county."""
    links = count_valid_links(sheets, prevalence)
    link_counts = F.broadcast(group_sum(links, POSITION_KEY, "link_count"))
    # Placeholder rows keep unmapped positions in the result without affecting any weight.
    programme = F.explode(F.lit([p.name for p in PROGRAMMES])).alias("programme")
    county_programmes = filter_programmes(
        prevalence.filter(all_not_null(COUNTY_KEY)).select(*COUNTY_KEY, programme)
    )
    all_positions = county_programmes.withColumn(
        "position_no", F.explode(F.sequence(F.lit(1), "width"))
    )

    keys = [*COUNTY_KEY, *POSITION_KEY]
    weights = sum_by_non_null_keys(
        union_by_name([_join_prevalence_to_links(prevalence, links), all_positions]),
        keys,
        "weight",
    )
    weights_with_counts = fill_column_nulls(
        join_on(weights, link_counts, POSITION_KEY, "left"), "link_count", 0
    )
    return weights_with_counts.select(*keys, "link_count", "weight")
