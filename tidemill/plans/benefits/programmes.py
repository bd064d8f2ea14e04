"""Definitions and mask parsing rules for the three benefit programmes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.masks import (
    canonical_digits,
    position_bits,
    widen_mask,
    raw_digits,
)
from tidemill.functions.text import replace_values

# The mask column header in a benefit file is this prefix followed by the programme's suffix.
MASK_HEADER_PREFIX = "pbp_b19b_states_ehc_"


@dataclass(frozen=True)
class Programme:
    """A programme whose masks have ``width`` positions in current filings and ``earlier_width`` in older ones."""

    name: str
    width: int
    earlier_width: int
    heading_suffix: str

    @property
    def total_column(self) -> str:
        """The output column for a plan's score. Despite its name, it is a sum of prevalence, not a count."""
        return f"no_of_chronic_states_{self.name}"


SSBCI = Programme("ssbci", width=20, earlier_width=20, heading_suffix="ssbci")
UF = Programme("uf", width=14, earlier_width=14, heading_suffix="uf")
VBID = Programme("vbid", width=11, earlier_width=10, heading_suffix="vbd")
PROGRAMMES = (SSBCI, UF, VBID)
MAX_WIDTH = max(programme.width for programme in PROGRAMMES)

# The mapping workbook has one sheet of condition names, plus one sheet of positions per programme.
CONDITION_SHEET = "main data"
SHEETS = (CONDITION_SHEET, *(programme.name for programme in PROGRAMMES))


def filter_programmes(
    df: DataFrame, programmes: Sequence[Programme] = PROGRAMMES
) -> DataFrame:
    """Filter to the given programmes and add their ``width`` and ``earlier_width`` columns."""

    def lookup_attribute(getter: Callable[[Programme], int]) -> Column:
        return F.coalesce(
            *(F.when(F.col("programme") == p.name, getter(p)) for p in programmes)
        )

    return df.filter(
        F.col("programme").isin([programme.name for programme in programmes])
    ).withColumns(
        {
            "width": lookup_attribute(lambda p: p.width),
            "earlier_width": lookup_attribute(lambda p: p.earlier_width),
        }
    )


def with_padded_masks(benefits: DataFrame, trust_width: bool = False) -> DataFrame:
    """Add ``padded_mask`` and ``position_bits``, a bitmask of its set positions, to each benefit row.

    Many masks have lost their leading zeros, so only significant digits are used, and a null or non-numeric mask
    sets no positions. A VBID mask with fewer than eleven significant digits is therefore parsed as a legacy
    ten-position mask, even if it was filed with a leading zero. With ``trust_width``, full-width masks are used as is.
    """
    digits = canonical_digits("states_mask")
    if trust_width:
        raw_mask = raw_digits("states_mask")
        digits = F.when(F.length(raw_mask) == F.col("width"), raw_mask).otherwise(
            digits
        )
    return (
        filter_programmes(benefits)
        .withColumn("padded_mask", digits)
        .withColumn(
            "padded_mask",
            widen_mask("padded_mask", F.col("earlier_width"), F.col("width")),
        )
        .withColumn("position_bits", position_bits("padded_mask", F.col("width")))
    )


def programme_from_header(header: Column) -> Column:
    """Infer a benefit file's programme from its mask column header."""
    suffix = F.substr(header, F.lit(len(MASK_HEADER_PREFIX) + 1))
    return replace_values(
        suffix, {programme.heading_suffix: programme.name for programme in PROGRAMMES}
    )
