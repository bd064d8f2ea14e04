"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_ids_and_texts
from tests.support import assert_tables_equal, row_multiset
from tidemill.llm import duckdb_sql, queries
from tidemill.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps


def normalize_line(line):
    return line.strip(" \t\n\x0b\x0c\r").encode().lower()


def drop_common_lines(rows, min_documents, keep_first):
    occurrences_by_line = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for position, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_line[normalize_line(line)].append((row, position))

    def should_keep_line(row, position, line):
        occurrences = occurrences_by_line[normalize_line(line)]
        is_common = (
            normalize_line(line)
            and len({document for document, _ in occurrences}) >= min_documents
        )
        return not is_common or (keep_first and occurrences[0] == (row, position))

    def filter_lines(row):
        return "\n".join(
            line
            for position, line in enumerate(row[1].split("\n"))
            if should_keep_line(row, position, line)
        )

    return [(row[0], row[1] and filter_lines(row)) for row in rows]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("batch_rows", [3, 10_000])
@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (5, False)])
def test_matches_reference_across_partition_and_batch_boundaries(
    frame, settings, min_documents, keep_first, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(1)
    lines = [
        "Menu",
        " menu\r",
        "MENU",
        "",
        " ",
        "Écu",
        "écu",
        " menu",
        *(f"line {n}" for n in range(60)),
    ]
    weights = [20, 5, 5, 5, 2, 1, 1, 1, *[1] * 60]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 12))))
        for doc_id in range(60)
    ]
    rows += [
        (100, "said often by one\n" * 40),
        *[(101, "in a row that repeats\nmenu")] * 6,
        *EDGE_CASE_ROWS,
    ]
    docs = documents(frame, rows)
    result = apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first=keep_first)
    )
    assert row_multiset(collect_ids_and_texts(result)) == row_multiset(
        drop_common_lines(rows, min_documents, keep_first)
    )


def test_bitmap_stores_only_run_boundaries(frame):
    docs = frame(
        "doc_id bigint, text string",
        (1, "ab\nab\nab\nown\nc\nab"),
        (2, "ab\nc"),
        (3, "other"),
    )
    bitmaps_df = build_keep_bitmaps(docs, min_documents=2, min_length=2)
    assert {row.doc_id: row.flips for row in bitmaps_df.collect()} == {
        1: [0, 3, 5, 6],
        2: [0, 1],
    }
    assert row_multiset(apply_keep_bitmaps(docs, bitmaps_df, "lost")) == row_multiset(
        [(1, "own\nc", 4), (2, "c", 1), (3, "other", 0)]
    )


def test_query_matches_reference_sql(spark, typical):
    result = queries.deduplicated_lines(spark, typical.folder).toArrow()
    assert_tables_equal(result, typical.sql(duckdb_sql.LINE_DEDUP_SQL))
    assert sum(result["n_dropped"].to_pylist()) > 0
