"""One reader per upload feed. Each takes a DataFrame with ``file_path`` and ``file_bytes`` columns.

An invalid file never fails the batch. It produces no rows and is listed in the ``problems`` report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal, parse_identifier, parse_integer
from tidemill.functions.text import null_if_missing, trim
from tidemill.operators.columns import trim_strings
from tidemill.plans.benefits.programmes import (
    CONDITION_SHEET,
    MASK_HEADER_PREFIX,
    SHEETS,
    programme_from_header,
)
from tidemill.plans.media.mappings import (
    HIERARCHY_HEADERS,
    PRODUCT_COLUMNS,
    PRODUCT_ENCODING,
    STALE_HIERARCHY_COLUMNS,
)
from tidemill.runtime import materialize, run_concurrently
from tidemill.sources.csv_files import write_csv
from tidemill.sources.grids import (
    get_cell,
    read_csv_blocks,
    get_header_index,
    explode_records,
)
from tidemill.sources.workbooks import read_workbook_blocks

COUNTY_HEADERS = {"state_name": "State", "county": "County"}
BENEFIT_HEADERS = {
    "bid_id": "bid_id",
    "plan_year": "Year",
    "pbp_vbid_group_id": "pbp_vbid_group_id",
}


@dataclass(frozen=True)
class ReadResult:
    """Parsed rows and named data quality reports for a set of files. The files are parsed only once."""

    rows: DataFrame
    reports: Mapping[str, DataFrame]

    def write_reports(self, output: str) -> DataFrame:
        """Write each report under ``output`` as CSV with a header, and return the parsed rows."""
        write_actions = [
            partial(write_csv, report_df, f"{output}/{name}")
            for name, report_df in self.reports.items()
        ]
        run_concurrently(self.rows.sparkSession, write_actions)
        return self.rows


def read_product_maps(files: DataFrame) -> ReadResult:
    """Read Latin-1 product maps. Blank records are dropped before trimming, so whitespace-only records are kept."""
    blocks_df, problems_df = _validate_blocks(
        read_csv_blocks(files, PRODUCT_ENCODING), PRODUCT_COLUMNS
    )
    records_df = explode_records(
        blocks_df, {name: name for name in PRODUCT_COLUMNS}
    ).filter(_has_values())
    return ReadResult(
        trim_strings(
            records_df.select("file_path", *PRODUCT_COLUMNS), keep=["file_path"]
        ),
        {"problems": problems_df},
    )


def read_hierarchies(files: DataFrame) -> ReadResult:
    """Read, trim and deduplicate campaign hierarchies. Records with a non-numeric campaign ID are quarantined."""
    blocks_df, problems_df = _validate_blocks(
        read_csv_blocks(files), HIERARCHY_HEADERS.values()
    )
    records_df = explode_records(blocks_df, HIERARCHY_HEADERS).filter(
        _has_values(ignore=STALE_HIERARCHY_COLUMNS)
    )
    cleaned_df = trim_strings(
        records_df.select("file_path", "row_no", *HIERARCHY_HEADERS), keep=["file_path"]
    )
    campaign_id = parse_identifier("campaign_id")
    has_invalid_id = F.col("campaign_id").isNotNull() & campaign_id.isNull()
    valid_df = (
        cleaned_df.filter(~has_invalid_id)
        .withColumn("campaign_id", campaign_id)
        .drop("row_no")
        .distinct()
    )
    return ReadResult(
        valid_df,
        {"problems": problems_df, "quarantine": cleaned_df.filter(has_invalid_id)},
    )


def read_benefits(files: DataFrame) -> ReadResult:
    """Read benefit files as raw strings, deriving the programme from the mask column's header."""
    mask_headers = F.filter(
        "header", lambda header: header.startswith(MASK_HEADER_PREFIX)
    )
    mask_header = F.coalesce(F.get(mask_headers, 0), F.lit(f"{MASK_HEADER_PREFIX}*"))
    headers = {**BENEFIT_HEADERS, "states_mask": F.col("mask_heading")}
    blocks_df, problems_df = _validate_blocks(
        read_csv_blocks(files).withColumn("mask_heading", mask_header), headers.values()
    )
    records_df = explode_records(
        blocks_df.withColumn("programme", programme_from_header(F.col("mask_heading"))),
        headers,
    )
    return ReadResult(
        records_df.select("file_path", "programme", *headers), {"problems": problems_df}
    )


def read_prevalence(files: DataFrame) -> ReadResult:
    """Read wide prevalence files and unpivot to one row per county and condition. Non-numeric cells are reported."""
    blocks_df, problems_df = _validate_blocks(
        read_csv_blocks(files), COUNTY_HEADERS.values()
    )
    cells_df = (
        explode_records(blocks_df, COUNTY_HEADERS)
        .select("*", F.posexplode("header").alias("place", "cms_data"))
        .filter(~F.col("cms_data").isin(*COUNTY_HEADERS.values()))
        .select(
            "file_path",
            "row_no",
            *COUNTY_HEADERS,
            "cms_data",
            trim(get_cell(F.col("place"))).alias("cell"),
        )
        .withColumn("prevalence", parse_decimal("cell"))
    )
    non_numeric_df = cells_df.filter("cell IS NOT NULL AND prevalence IS NULL").drop(
        "prevalence"
    )
    return ReadResult(
        cells_df.drop("row_no", "cell"),
        {"problems": problems_df, "not_numbers": non_numeric_df},
    )


def read_workbooks(files: DataFrame) -> ReadResult:
    """Read the condition sheet and the three programme sheets of mapping workbooks.

    A workbook with a missing sheet or header is reported, but its remaining data is still read.
    """
    blocks_df = materialize(read_workbook_blocks(files, SHEETS))
    label_header = F.when(F.col("sheet") == CONDITION_SHEET, "CMS data").otherwise(
        "pos_add_ben"
    )
    records_df = (
        explode_records(
            blocks_df, {"idx": "Index", "label": label_header}, na_values=()
        )
        .select(
            "file_path", "sheet", "row_no", parse_integer("idx").alias("idx"), "label"
        )
        .filter("idx IS NOT NULL OR label IS NOT NULL")
    )
    is_header_missing = (
        F.least(get_header_index("Index"), get_header_index(label_header)) < 0
    )
    sheet_problems = F.concat_ws(
        "; ",
        _format_name_list(
            "missing sheets",
            F.array_except(F.lit(list(SHEETS)), F.collect_set("sheet")),
        ),
        _format_name_list(
            "missing columns on",
            F.sort_array(F.collect_set(F.when(is_header_missing, F.col("sheet")))),
        ),
    )
    problems_df = blocks_df.groupBy("file_path").agg(
        F.coalesce(F.max("problem"), sheet_problems).alias("problem")
    )
    return ReadResult(records_df, {"problems": problems_df.filter("problem != ''")})


READERS: Mapping[str, Callable[[DataFrame], ReadResult]] = {
    "product_map": read_product_maps,
    "hierarchy": read_hierarchies,
    "benefits": read_benefits,
    "prevalence": read_prevalence,
    "workbook": read_workbooks,
}


def _validate_blocks(
    blocks_df: DataFrame, required_headers: Iterable[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Parse the files and return the blocks of valid files along with a problems report.

    A record whose cell count differs from the header's is still read, but is reported since the file may be truncated.
    """
    missing_headers = F.array_except(F.array(*map(F.lit, required_headers)), "header")
    parsed_df = materialize(
        blocks_df.withColumn(
            "problem",
            F.coalesce(
                "problem", _format_name_list("missing columns", missing_headers)
            ),
        )
    )
    ragged_row_numbers = F.expr(
        "filter(records, record -> size(record.cells) != size(header)).row_no"
    ).cast("array<string>")
    problems_df = parsed_df.filter("problem IS NULL OR block_no = 0").select(
        "file_path",
        F.coalesce(
            "problem",
            _format_name_list("records of another length", ragged_row_numbers),
        ).alias("problem"),
    )
    return parsed_df.filter("problem IS NULL"), problems_df.filter(
        "problem IS NOT NULL"
    )


def _format_name_list(prefix: str, names: Column) -> Column:
    return F.when(
        F.size(names) > 0, F.concat(F.lit(f"{prefix}: "), F.array_join(names, ", "))
    )


def _has_values(ignore: Iterable[str] = ()) -> Column:
    """Return a predicate matching records with a non-null cell in any column not listed in ``ignore``."""
    checked_cells = F.zip_with(
        "header", "cells", lambda header, cell: F.when(~header.isin(list(ignore)), cell)
    )
    return F.exists(checked_cells, lambda cell: null_if_missing(cell).isNotNull())
