"""Helpers for joining compact per-document results back to their source documents.

The document key is the id plus a hash of the text, so results match the correct row even when ids are null or
duplicated. Rows with the same id and text hash are treated as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import join_on

DOCUMENT_KEY = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the document key, the text and any ``extra_columns``."""
    return docs.select(
        *_document_key_columns(), text_or_empty().alias("text"), *extra_columns
    )


def fetch_texts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Join ``text`` onto ``requests``, which must have one row per document key."""
    return join_on(select_keyed_texts(docs), requests, DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )


def join_by_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on the document key, nesting each input row in a ``document`` struct to avoid name clashes."""
    return join_on(
        docs.select(F.struct("*").alias("document"), *_document_key_columns()),
        results,
        DOCUMENT_KEY,
        how,
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keep the rows whose document key is not in ``rejected``."""
    return join_by_document_key(
        docs, rejected.select(*DOCUMENT_KEY), "left_anti"
    ).select("document.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if ``func`` reads it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def filter_by_bitmap(items: Column, flips: Column) -> Column:
    """Apply a run-length bitmap to an array: keep items up to the first flip, drop them up to the second, and so on."""

    def concat_kept_runs(array: Column) -> Column:
        def slice_run(run_index: Column) -> Column:
            start = F.coalesce(F.get(flips, 2 * run_index - 1), F.lit(0))
            end = F.coalesce(F.get(flips, 2 * run_index), F.size(array))
            return F.slice(array, start + 1, end - start)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.shiftright(F.size(flips), 1)), slice_run)
        )

    return evaluate_once(items, concat_kept_runs)


def dropped_count(flips: Column) -> Column:
    """Count the items that a run-length bitmap drops, returning 0 for a null bitmap."""
    alternating_sum = F.aggregate(
        flips, F.lit(0).cast("long"), lambda acc, flip: flip - acc
    )
    return F.coalesce(alternating_sum, F.lit(0))


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]
