"""Add notice headers to a table of ``file_path`` and ``file_text``. Uses one scan and no shuffle, so it can stream."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.plans.corpus.notebooks import stamp_json
from tidemill.plans.corpus.styles import (
    COMMENT_STYLES,
    NO_STYLE,
    NOTEBOOK,
    SKIPPED_NAMES,
    CommentStyle,
    classify_files,
)

DEFAULT_NOTICE = "Internal use only."


def stamp_text(
    text: Column,
    style: Column,
    notice: str,
    styles: Sequence[CommentStyle] = COMMENT_STYLES,
) -> Column:
    """Prepend the notice as a comment. Return null if the text starts with that header or has no comment style."""
    header = F.coalesce(
        *(
            F.when(style == candidate.opener, candidate.header(notice))
            for candidate in styles
        )
    )
    return F.when(~text.startswith(header), F.concat(header, text))


def stamp_files(
    files_df: DataFrame,
    notice: str,
    styles: Sequence[CommentStyle] = COMMENT_STYLES,
    skipped_names: Collection[str] = SKIPPED_NAMES,
    dry_run: bool = False,
) -> DataFrame:
    """Add the notice to each file and return its ``comment_style``, ``new_text`` and ``status``. Idempotent.

    The status is ``stamped``, ``unchanged``, ``skipped``, or ``failed`` with a ``reason``. With ``dry_run``, the
    ``new_text`` column is omitted.
    """
    text = F.col("file_text")
    style = F.col("comment_style")
    # Only notebook text is sent to the Python workers.
    notebook_result = stamp_json(
        F.when(style == NOTEBOOK, text), notice, dry_run=dry_run
    )
    read_error = F.when(
        (style != NO_STYLE) & text.isNull(), "the file couldn't be read"
    )
    stamped_df = (
        classify_files(files_df, styles, skipped_names)
        .withColumn("notebook", notebook_result)
        .withColumn(
            "stamped_text",
            F.coalesce(
                "notebook.stamped_text", stamp_text(text, style, notice, styles)
            ),
        )
        .withColumn("reason", F.coalesce("notebook.reason", read_error))
    )
    status = (
        F.when(style == NO_STYLE, "skipped")
        .when(F.col("reason").isNotNull(), "failed")
        .when(F.col("stamped_text").isNotNull(), "stamped")
        .otherwise("unchanged")
    )
    new_text_columns = (
        [] if dry_run else [F.coalesce("stamped_text", text).alias("new_text")]
    )
    return stamped_df.select(
        "file_path",
        "comment_style",
        status.alias("status"),
        *new_text_columns,
        "reason",
    )


def failed_files(stamped_df: DataFrame) -> DataFrame:
    """Return the path and failure reason of each file that couldn't be stamped."""
    return stamped_df.filter("status = 'failed'").select("file_path", "reason")


def summarize_coverage(stamped_df: DataFrame) -> DataFrame:
    """Count the files that already had the notice, were missing it, or failed, per repository and comment style."""
    repository = F.expr("left(file_path, instr(file_path, '/') - 1) AS repository")
    return stamped_df.groupBy(repository, "comment_style").agg(
        F.count("*").alias("file_count"),
        F.expr("count_if(status = 'unchanged') AS with_notice"),
        F.expr("count_if(status = 'stamped') AS without_notice"),
        F.expr("count_if(status = 'failed') AS failed_files"),
    )
