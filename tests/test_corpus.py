"""Tests for license notice stamping against a per-file Python reference implementation."""

import json
import re
from collections import Counter

import pytest

from tests.support import row_multiset, csv_rows
from tidemill.plans.corpus import queries
from tidemill.plans.corpus.stamping import stamp_files
from tidemill.streaming.queries import stream_stamp_files

NOTICE = "Internal use only."
HEADERS = {
    r"\.(py|ya?ml|sh|env|ps1|rb)$|Dockerfile$|^(?i:dockerfile)$": "# {}\n",
    r"\.([jt]sx?|cs|php|go|java|kt|c|cpp|h|swift)$": "// {}\n",
    r"\.(html|csproj|config|xa?ml)$": "<!-- {} -->\n",
    r"\.s?css$": "/* {} */\n",
    r"\.sql$": "-- {}\n",
    r"\.bat$": "REM {}\n",
    r"\.vb$": "' {}\n",
}


def expected_notebook(text):
    try:
        notebook = json.loads(text)
        metadata = {**notebook.get("metadata", {})}
    except (TypeError, ValueError, AttributeError):
        return "failed", text
    if "license" in metadata:
        return "unchanged", text
    return "stamped", json.dumps(
        notebook | {"metadata": metadata | {"license": NOTICE}},
        indent=4,
        ensure_ascii=False,
    )


def expected_files(data):
    """Yield each file's path with its expected comment style, status and new text."""
    for path, text in data.rows("FROM source_files"):
        name = path.split("/")[-1]
        headers = [
            header.format(NOTICE)
            for pattern, header in HEADERS.items()
            if re.search(pattern, name)
        ]
        if name.endswith(".ipynb"):
            yield path, "notebook", *expected_notebook(text)
        elif not headers or name == "add_license.py":
            yield path, "none", "skipped", text
        else:
            status = (
                "failed"
                if text is None
                else "unchanged" if text.startswith(headers[0]) else "stamped"
            )
            yield path, headers[0].split()[0], status, (
                headers[0] + text if status == "stamped" else text
            )


@pytest.mark.parametrize("query", [queries.stamp_corpus, stream_stamp_files])
def test_notice_format_matches_file_type(spark, any_data, query):
    expected = [
        (path, status, text) for path, _, status, text in expected_files(any_data)
    ]
    assert row_multiset(query(spark, any_data.folder)) == row_multiset(expected)


def test_stamps_notebooks_and_reports_failures(spark, any_data, output):
    expected = [
        (path, status, text)
        for path, style, status, text in expected_files(any_data)
        if style == "notebook"
    ]
    assert row_multiset(
        queries.stamp_notebooks(spark, any_data.folder, output)
    ) == row_multiset(expected)
    reported_paths = {
        row["file_path"] for row in csv_rows(f"{output}/failed_files") if row["reason"]
    }
    assert reported_paths == {
        path for path, status, _ in expected if status == "failed"
    }


def test_coverage_matches_expected_status_counts(spark, any_data):
    groups = {}
    for path, style, status, _ in expected_files(any_data):
        groups.setdefault(
            (path.split("/")[0] if "/" in path else "", style), Counter()
        )[status] += 1
    expected = [
        (*key, counts.total(), counts["unchanged"], counts["stamped"], counts["failed"])
        for key, counts in groups.items()
    ]
    assert row_multiset(
        queries.notice_coverage(spark, any_data.folder)
    ) == row_multiset(expected)


def test_stamping_is_idempotent(spark, awkward):
    notice = '© "Ünï" \\ 100%'
    first = queries.stamp_corpus(spark, awkward.folder, notice=notice).selectExpr(
        "file_path", "new_text AS file_text"
    )
    second = stamp_files(first, notice)
    assert second.filter("status = 'stamped'").isEmpty()
    assert row_multiset(second.select("file_path", "new_text")) == row_multiset(first)


def test_preserves_notebook_key_order_and_values(frame):
    text = '{"z": [], "a": ["\\u00e9", "\\ud800", 1.5]}'
    (stamped,) = stamp_files(
        frame("file_path string, file_text string", ("a.ipynb", text)), "N"
    ).collect()
    assert stamped.new_text.split("\n") == [
        "{",
        '    "z": [],',
        '    "a": [',
        '        "é",',
        '        "\\ud800",',
        "        1.5",
        "    ],",
        '    "metadata": {',
        '        "license": "N"',
        "    }",
        "}",
    ]


def test_deeply_nested_notebook_fails_without_affecting_other_files(frame):
    # The malformed notebook is synthetic test data.
    files = frame(
        "file_path string, file_text string",
        ("deep.ipynb", "[" * 500_000),
        ("fine.ipynb", "{}"),
    )
    assert [row.status for row in stamp_files(files, NOTICE).collect()] == [
        "failed",
        "stamped",
    ]


@pytest.mark.parametrize("notice", ["", "two\nlines", "ends */ the comment"])
def test_rejects_empty_multiline_or_comment_terminating_notice(frame, notice):
    with pytest.raises(ValueError, match="one-line"):
        stamp_files(frame("file_path string, file_text string"), notice)


def test_preserves_notebook_numbers_beyond_float_range_and_precision(
    spark, frame, data_dir
):
    numbers = [
        "1e400",
        "0.12345678901234567890123",
        "1e-999999999999999999999",
        "9" * 5000,
        "2.5",
    ]
    texts = {
        "a.ipynb": f'{{"n": [{", ".join(numbers)}]}}',
        "b.ipynb": '{"a":NaN}',
        "c.ipynb": '{"a":-Infinity}',
    }
    folder = data_dir(
        source_files=frame("file_path string, file_text string", *texts.items())
    )
    stamped, *failed = sorted(queries.stamp_notebooks(spark, folder).collect())
    parsed = json.loads(stamped.new_text, parse_float=str, parse_int=str)
    assert parsed == {"n": numbers, "metadata": {"license": NOTICE}}
    assert stamped.new_text.count('"') == 8
    assert [tuple(row) for row in failed] == [
        (path, "failed", texts[path]) for path in ("b.ipynb", "c.ipynb")
    ]
