"""Determine which files need a notice and which comment style to use."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTEBOOK = "notebook"
NO_STYLE = "none"


@dataclass(frozen=True)
class CommentStyle:
    """A single-line comment syntax and the case-sensitive file name suffixes it applies to."""

    opener: str
    endings: str
    closer: str = ""

    def header(self, notice: str) -> str:
        """Render the notice as the first line of a file."""
        if (
            len(notice.splitlines()) != 1
            or notice != notice.strip()
            or (self.closer and self.closer in notice)
        ):
            raise ValueError(
                f"{notice!r} doesn't fit in a one-line {self.opener} comment"
            )
        return f"{self.opener} {notice} {self.closer}".rstrip() + "\n"


# Source file types that need a notice, grouped by comment syntax.
COMMENT_STYLES = (
    CommentStyle("#", ".py .yaml .yml .sh .env .ps1 .rb Dockerfile"),
    CommentStyle("//", ".js .jsx .ts .tsx .cs .php .go .java .kt .c .cpp .h .swift"),
    CommentStyle("<!--", ".html .csproj .config .xml .xaml", closer="-->"),
    CommentStyle("/*", ".css .scss", closer="*/"),
    CommentStyle("--", ".sql"),
    CommentStyle("REM", ".bat"),
    CommentStyle("'", ".vb"),
)

# File names that never get a notice: a repository's README and its own license header script.
SKIPPED_NAMES = ("README.md", "add_license.py")


def classify_files(
    files_df: DataFrame,
    styles: Sequence[CommentStyle] = COMMENT_STYLES,
    skipped_names: Collection[str] = SKIPPED_NAMES,
) -> DataFrame:
    """Add a ``comment_style`` column based on the file name: the opening delimiter, ``notebook`` or ``none``."""
    file_name = F.col("_name")
    style_expr = F.when(file_name.isin(list(skipped_names)), NO_STYLE).when(
        file_name.endswith(".ipynb"), NOTEBOOK
    )
    for style in styles:
        style_expr = style_expr.when(
            reduce(or_, map(file_name.endswith, style.endings.split())), style.opener
        )
    # Match Dockerfile case-insensitively.
    base_name = F.regexp_replace(
        F.substring_index("file_path", "/", -1), r"(?i)\Adockerfile\z", "Dockerfile"
    )
    return (
        files_df.withColumn("_name", base_name)
        .withColumn("comment_style", style_expr.otherwise(NO_STYLE))
        .drop("_name")
    )
