"""Load the four scoring inputs from tables or analyst-maintained files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal, parse_identifier
from tidemill.functions.text import column, trim
from tidemill.operators.aggregates import count_by
from tidemill.operators.columns import rename, require_columns
from tidemill.operators.filters import filter_equals
from tidemill.operators.reshape import union_by_name
from tidemill.plans.benefits.landscape import (
    COUNTY_KEY,
    CURRENT_YEAR,
    normalize_listings,
)
from tidemill.plans.benefits.programmes import (
    CONDITION_SHEET,
    MASK_HEADER_PREFIX,
    programme_from_header,
    with_padded_masks,
)
from tidemill.plans.uploads.feeds import read_workbooks
from tidemill.sources.grids import read_binary_files
from tidemill.sources.tables import Source, is_csv, open_source, get_table_path

_TABLES = ("plan_benefits", "plan_landscape", "mapping_sheets", "county_prevalence")
_HEADER_RENAMES = {"State": "state_name", "County": "county", "Year": "plan_year"}
_BENEFIT_INT_COLUMNS = ("plan_year", "pbp_vbid_group_id")


@dataclass(frozen=True)
class ScoringInputs:
    """Benefit rows with padded masks, plan listings, unioned mapping sheets and wide-format county prevalence.

    If benefits or prevalence are read from CSV, ``unreadable_cells`` counts the values that failed numeric parsing and
    are treated as missing, grouped by ``input``, ``column_name`` and ``bad_value``.
    """

    benefits: DataFrame
    listings: DataFrame
    sheets: DataFrame
    prevalence: DataFrame
    unreadable_cells: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        benefits: Source,
        landscape: Source,
        sheets: Source,
        prevalence: Source,
        current_year: int = CURRENT_YEAR,
        trust_width: bool = False,
    ) -> ScoringInputs:
        """Load each input from a table or a file: an .xlsx workbook for the sheets, CSV with a header for the others.

        ``current_year`` is the default for landscape rows with no year. For ``trust_width``, see
        ``with_padded_masks``.
        """
        sources = {
            "plan_benefits": benefits,
            "plan_landscape": landscape,
            "county_prevalence": prevalence,
        }
        tables = {
            name: open_source(spark, source, name) for name, source in sources.items()
        }
        csv_tables = {
            name: rename(tables[name], _HEADER_RENAMES)
            for name, source in sources.items()
            if is_csv(source)
        }
        parse_errors = []
        if (raw_df := csv_tables.get("plan_benefits")) is not None:
            tables["plan_benefits"] = _parse_benefits(raw_df)
            parse_errors.append(
                _count_unparseable_cells(
                    raw_df, "plan_benefits", _BENEFIT_INT_COLUMNS, _parse_int_column
                )
            )
        if (raw_df := csv_tables.get("plan_landscape")) is not None:
            tables["plan_landscape"] = _parse_landscape(raw_df)
        if (raw_df := csv_tables.get("county_prevalence")) is not None:
            tables["county_prevalence"] = _parse_prevalence(raw_df)
            parse_errors.append(
                _count_unparseable_cells(
                    raw_df,
                    "county_prevalence",
                    condition_names(raw_df),
                    _parse_decimal_column,
                )
            )

        is_workbook = isinstance(sheets, str) and sheets.lower().endswith(".xlsx")
        return cls(
            with_padded_masks(tables["plan_benefits"], trust_width),
            normalize_listings(tables["plan_landscape"], current_year),
            (
                _read_mapping_sheets(spark, sheets)
                if is_workbook
                else open_source(spark, sheets, "mapping_sheets")
            ),
            tables["county_prevalence"],
            union_by_name(parse_errors) if parse_errors else None,
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> ScoringInputs:
        """Load the four input tables from ``data_dir``."""
        return cls.open(
            spark, *(get_table_path(data_dir, table_name) for table_name in _TABLES)
        )

    def of_year(self, year: int = CURRENT_YEAR) -> ScoringInputs:
        """Filter benefits and listings to a single plan year."""
        return replace(
            self,
            benefits=filter_equals(self.benefits, "plan_year", year),
            listings=filter_equals(self.listings, "plan_year", year),
        )

    def listed_once(self) -> ScoringInputs:
        """Drop duplicate listings, which would otherwise multiply a plan's score."""
        return replace(self, listings=self.listings.distinct())


def condition_names(prevalence: DataFrame) -> list[str]:
    """Return the condition columns of a wide prevalence table: all columns except the county key."""
    return [name for name in prevalence.columns if name not in COUNTY_KEY]


def cast_benefit_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the year and group ID from strings to integers, or null if invalid. The mask remains a string."""
    return raw_df.withColumns(
        {name: _parse_int_column(name) for name in _BENEFIT_INT_COLUMNS}
    )


def _parse_int_column(name: str) -> Column:
    return parse_identifier(trim(name), "int")


def _parse_decimal_column(name: str) -> Column:
    return parse_decimal(trim(name))


def _count_unparseable_cells(
    raw_df: DataFrame,
    table_name: str,
    cols: Sequence[str],
    parser: Callable[[str], Column],
) -> DataFrame:
    cells = raw_df.unpivot(
        [], [column(name) for name in cols], "column_name", "bad_value"
    )
    invalid_cells = cells.filter(
        F.col("bad_value").isNotNull() & parser("bad_value").isNull()
    )
    return count_by(
        invalid_cells.withColumn("input", F.lit(table_name)),
        ["input", "column_name", "bad_value"],
    )


def _parse_benefits(raw_df: DataFrame) -> DataFrame:
    mask_col = next(
        (name for name in raw_df.columns if name.startswith(MASK_HEADER_PREFIX)),
        f"{MASK_HEADER_PREFIX}*",
    )
    require_columns(raw_df, ["bid_id", "plan_year", "pbp_vbid_group_id", mask_col])
    programme = programme_from_header(F.lit(mask_col))
    benefits = raw_df.select(
        "bid_id",
        programme.alias("programme"),
        *_BENEFIT_INT_COLUMNS,
        column(mask_col).alias("states_mask"),
    )
    return cast_benefit_columns(benefits)


def _parse_landscape(raw_df: DataFrame) -> DataFrame:
    # Fail the job on an unparseable year, since a null would silently default to the current year.
    year = (
        trim("plan_year").cast("double")
        if "plan_year" in raw_df.columns
        else F.lit(None)
    )
    return raw_df.withColumn("plan_year", year.cast("int"))


def _parse_prevalence(raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, COUNTY_KEY)
    return raw_df.withColumns(
        {name: parse_decimal(trim(name)) for name in condition_names(raw_df)}
    )


def _read_mapping_sheets(spark: SparkSession, path: str) -> DataFrame:
    result = read_workbooks(read_binary_files(spark, path))
    if error := result.reports["problems"].first():
        raise ValueError(f"{error.file_path}: {error.problem}")
    is_condition_sheet = F.col("sheet") == CONDITION_SHEET
    return result.rows.select(
        "sheet",
        "idx",
        F.when(~is_condition_sheet, F.col("label")).alias("pos_add_ben"),
        F.when(is_condition_sheet, F.col("label")).alias("cms_data"),
    )
