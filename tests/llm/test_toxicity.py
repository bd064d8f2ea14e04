"""Tests for the toxicity model on held-out documents."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    random_words,
)
from tests.support import row_multiset
from tidemill.llm import queries
from tidemill.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity_model
from tidemill.runtime import create_literal_df

# Synthetic data: nonsense words used as placeholders for insults.
INSULTS = ["zorgwit", "zorgwits", "Quibnäk", "QUIBNÄK!!", "vexwump"]
WORDS = random_words(0, 500)


def sentences(seed, count):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=8)) for _ in range(count)]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            n,
            ". ".join(
                [*sentences(n, 6), f"you {INSULTS[n % 5]}" if n % 4 == 0 else "you"]
            ),
        )
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9007, 0),
    ]
    docs = create_literal_df(
        spark, [*rows, *EDGE_CASE_ROWS], "doc_id bigint, text string"
    )
    return docs, create_literal_df(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_detects_toxic_sentence_at_end_of_long_text(frame, model):
    clean_text = ".\n".join(sentences(1000, 30_000))
    rows = [
        (1, clean_text),
        (2, f"{clean_text}. What a (Quibnäk), truly? Bye"),
        (3, "such zorgwitted zorgwittery"),
        (4, None),
    ]
    results = dict(
        documents(frame, rows).select("doc_id", model.assess(F.col("text"))).collect()
    )
    assert (
        results[1] == results[4]
        and results[1].score < 0.01
        and results[1].sentences == []
    )
    assert [sentence[:2] for sentence in results[2].sentences] == [
        (30_000, "What a (Quibnäk), truly")
    ]
    assert results[2].score > 0.9 and results[3].score > 0.7


def test_sentence_scores_are_combined_by_noisy_or(frame, model):
    docs = documents(frame, [(1, "vexwump. fine. zorgwit"), (2, "")])
    results = dict(docs.select("doc_id", model.assess(F.col("text"))).collect())
    first, second = results[1].sentences
    assert 1 - results[1].score == pytest.approx(
        (1 - results[2].score) * (1 - first.score) * (1 - second.score)
    )


def test_drop_toxic_preserves_clean_rows_and_all_columns(frame, model):
    docs = documents(frame, [(9007, "a vexwump"), (None, "Zorgwit!"), *EDGE_CASE_ROWS])
    assert row_multiset(collect_ids_and_texts(drop_toxic(docs, model))) == row_multiset(
        EDGE_CASE_ROWS
    )


def test_save_and_load_preserves_predictions(spark, frame, model, output):
    model.save(spark, output)
    prediction_cols = [
        m.assess(F.col("text")) for m in (model, ToxicityModel.load(spark, output))
    ]
    results = (
        documents(frame, [(1, "you vexwump"), *EDGE_CASE_ROWS])
        .select(*prediction_cols)
        .collect()
    )
    assert all(before == after for before, after in results) and any(
        after.sentences for _, after in results
    )


@pytest.mark.usefixtures("many_partitions")
def test_capped_training_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    model_a, model_b = (
        train_toxicity_model(
            docs.repartition(n), labels, max_documents=300, max_hits=200
        )
        for n in (1, 5)
    )
    assert (
        len(model_a.cues) > 0 and model_a.weights.tolist() == model_b.weights.tolist()
    )


@pytest.mark.parametrize("kept_labels", ["false", "toxic = 0"])
def test_model_trained_without_toxic_examples_drops_no_rows(examples, kept_labels):
    docs, labels = examples
    assert (
        drop_toxic(docs, train_toxicity_model(docs, labels.filter(kept_labels))).count()
        == docs.count()
    )


def test_query_has_high_precision_on_held_out_labels(spark, typical):
    result = queries.toxicity_scores(spark, typical.folder).collect()
    assert len(result) == typical.rows("SELECT count(*) FROM documents")[0][0]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    labels = dict(typical.rows("SELECT doc_id, toxic FROM labels"))
    confusion_matrix = row_multiset(
        (labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 1] <= 1 and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )
