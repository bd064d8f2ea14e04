"""Test the corpus pipeline stages individually and end to end."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    folded_words,
    collect_ids_and_texts,
    shingles,
)
from tests.support import row_multiset
from tidemill.runtime import get_shared_dir

FILTERS = dict(corpus_pipeline.STAGES[:-1])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_clean_edge_case_rows(spark, frame, typical, name, rows):
    result = collect_ids_and_texts(
        FILTERS[name](spark, documents(frame, rows), typical.folder)
    )
    assert row_multiset(result) == row_multiset(
        set(rows) if name == "near_dedup" else rows
    )


def test_each_stage_processes_previous_stage_output(spark, typical, output):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_scratch_dirs = set(shared_dir.glob("_scratch-*"))
    pieces = corpus_pipeline.run(spark, typical.folder, output).collect()
    stage_dfs = [spark.read.parquet(f"{output}/{name}") for name in FILTERS]
    assert all(
        df.dtypes == spark.read.parquet(f"{typical.folder}/documents.parquet").dtypes
        for df in stage_dfs
    )
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs)
    non_toxic, line_deduped, near_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    toxicity_labels = dict(typical.rows("SELECT doc_id, toxic FROM labels"))
    outcomes = row_multiset(
        (label, doc_id in non_toxic) for doc_id, label in toxicity_labels.items()
    )
    assert outcomes[0, False] <= 1 and outcomes[1, False] > outcomes[1, True]

    assert line_deduped.keys() <= non_toxic.keys() and line_deduped != non_toxic
    assert (
        max(
            row_multiset(
                [line]
                for text in line_deduped.values()
                for line in set(text.split("\n")) - {""}
            ).values()
        )
        < 10
    )

    doc_ids = sorted(line_deduped)
    canonical_ids = {
        doc_ids[label]
        for label in brute_force_components(
            [shingles(folded_words(line_deduped[doc_id]), 5) for doc_id in doc_ids]
        )
    }
    assert (
        near_deduped
        == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}
        != line_deduped
    )

    items = [text for (text,) in typical.rows("SELECT text FROM benchmark")]
    assert decontaminated.items() < near_deduped.items() and not any(
        item in text for item in items for text in decontaminated.values()
    )
    assert {piece.doc_id for piece in pieces} == decontaminated.keys()
    assert set(shared_dir.glob("_scratch-*")) <= existing_scratch_dirs and not list(
        Path(output).glob("_scratch-*")
    )


def test_resume_skips_completed_stages(spark, typical, output, monkeypatch):
    def run_with_filters(resume, **predicates):
        stages = [
            (name, lambda _, docs, __, predicate=predicate: docs.filter(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, typical.folder, output, resume)

    failing_predicate = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters(False, first="doc_id < 10", second=failing_predicate)
    assert [path.name for path in Path(output).iterdir()] == ["first"]
    with pytest.raises(FileExistsError):
        run_with_filters(False, first="true", second="true")
    with pytest.raises(FileExistsError):
        run_with_filters(True, earlier="true", first="true")
    assert row_multiset(
        run_with_filters(True, first=failing_predicate, second="doc_id > 7").select(
            "doc_id"
        )
    ) == row_multiset([(8,), (9,)])
    assert (
        run_with_filters(
            True, first=failing_predicate, second=failing_predicate
        ).count()
        == 2
    )
