"""Run the upload readers on the ``uploaded_files`` table of a data directory.

Reports are written to ``output``, which defaults to a new directory under the cluster's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.filters import filter_equals
from tidemill.plans.uploads.feeds import READERS
from tidemill.plans.uploads.inbox import Inbox
from tidemill.plans.uploads.schemas import (
    MASK_COLUMNS,
    infer_csv_schemas,
    read_typed_cells,
)
from tidemill.runtime import new_work_dir
from tidemill.sources.tables import load_table


def read_workbook_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the condition and position sheets of all uploaded workbooks.

    Returns one row per file, sheet and non-empty sheet row, with its ``idx`` and ``label``. Corrupt workbooks and
    missing sheets are listed in ``problems``.
    """
    return _read_feed(spark, data_dir, "workbook", output)


def read_latin1_product_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the uploaded product maps, which are encoded in Latin-1.

    Returns one row per non-blank record, with values trimmed. Invalid files are listed in ``problems``.
    """
    return _read_feed(spark, data_dir, "product_map", output)


def read_hierarchy_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the uploaded campaign hierarchies and clean them for the refresh.

    Returns one row per file and distinct record. Records with an invalid ID are listed in ``quarantine``, and
    invalid files in ``problems``.
    """
    return _read_feed(spark, data_dir, "hierarchy", output)


def read_benefit_files_as_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the uploaded benefit files, preserving their raw values.

    Returns one row per record, all as strings, since numeric parsing would corrupt the masks. Invalid files are
    listed in ``problems``.
    """
    return _read_feed(spark, data_dir, "benefits", output)


def read_prevalence_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the uploaded prevalence files, whose condition columns may vary by file.

    Returns one row per record and condition. Unparseable values become null and are listed in ``not_numbers``.
    Invalid files are listed in ``problems``.
    """
    return _read_feed(spark, data_dir, "prevalence", output)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded CSV file's schema to reveal schema drift and codes that must be read as strings.

    Returns one row per file and column, with the narrowest type that fits its values.
    """
    return infer_csv_schemas(load_table(spark, data_dir, "uploaded_files"))


def read_files_with_inferred_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_text: Sequence[str] = MASK_COLUMNS,
) -> DataFrame:
    """Read the uploaded CSV files without a declared schema.

    Returns one row per file, record and column, with the value cast to the type inferred for its column in that file.
    Columns in ``keep_text`` remain strings. Unreadable files are listed in ``problems``.
    """
    result = read_typed_cells(load_table(spark, data_dir, "uploaded_files"), keep_text)
    return result.write_reports(output or new_work_dir(spark, "typed_uploads"))


def ingest_upload_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each uploaded file into its feed's table exactly once, recording every file in the manifest.

    Returns the ``manifest``: one row per file with its ``outcome``, ``stored_rows`` and ``bad_values``.
    """
    inbox = Inbox(spark, output or new_work_dir(spark, "inbox"))
    return inbox.ingest(load_table(spark, data_dir, "uploaded_files"))


def _read_feed(
    spark: SparkSession, data_dir: str, feed: str, output: str | None
) -> DataFrame:
    files = filter_equals(load_table(spark, data_dir, "uploaded_files"), "feed", feed)
    return READERS[feed](files).write_reports(
        output or new_work_dir(spark, f"{feed}_uploads")
    )
