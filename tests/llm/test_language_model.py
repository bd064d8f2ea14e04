"""Test the HMM recursions against brute-force path enumeration, and the scores against unigram counts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, folded_words, random_words
from tidemill.llm import queries
from tidemill.llm.batches import lengths_to_bounds
from tidemill.llm.hidden_markov import HiddenMarkovModel
from tidemill.llm.language_model import LanguageModel, score_texts

SEQUENCES = [[0], [3, 1, 1, 2, 0], [2, 2], [1, 0, 3, 3]]


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def flatten_sequences(sequences):
    return np.concatenate(sequences).astype(np.uint16), lengths_to_bounds(
        [len(sequence) for sequence in sequences]
    )


def path_probabilities(model, sequence):
    def compute_joint_probability(path):
        transition_probability = math.prod(
            model.transitions[transition] for transition in pairwise(path)
        )
        return (
            model.start[path[0]]
            * transition_probability
            * model.emissions[sequence, path].prod()
        )

    return {
        path: compute_joint_probability(path)
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_sum_over_all_paths(model):
    expected = [
        math.log10(sum(path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_weighted_sum_over_all_paths(model):
    expected = model.no_counts()
    for sequence in SEQUENCES:
        probabilities = path_probabilities(model, sequence)
        for path, probability in probabilities.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected,
                (row_indices, [*path, *path]),
                probability / sum(probabilities.values()),
            )
    assert model.expected_counts(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected, rel=1e-4
    )


def test_long_sequence_avoids_underflow_and_preserves_symbol_counts(model):
    symbols, bounds = flatten_sequences([[0, 1, 2, 3] * 10_000, *SEQUENCES * 400])
    assert -60_000 < model.log_likelihoods(symbols, bounds)[0] < -10_000
    assert model.expected_counts(symbols, bounds)[4:].sum(axis=1) == pytest.approx(
        np.bincount(symbols), rel=1e-4
    )


def expected_unigram_scores(rows, is_held_out):
    tokens_by_row = [[*folded_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokens_by_row)
        if not is_held_out(row[0])
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            *(
                row[0],
                is_held_out(row[0]),
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for row, tokens in zip(rows, tokens_by_row)
    ]


def assert_unigram_scores(actual, expected):
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:5])) for rows in (actual, expected)),
        strict=True,
    ):
        assert actual_row[:6] == (
            *expected_row[:5],
            pytest.approx(expected_row[5], rel=1e-9, abs=1e-9),
        )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("broadcast_words", [0, 15, 100_000])
def test_counts_are_exact_for_any_broadcast_size(frame, broadcast_words):
    rng = random.Random(3)
    words = random_words(3, 300)
    rows = [
        *((n, " ".join(rng.choices(words[: 5 * n + 1], k=n))) for n in range(60)),
        *EDGE_CASE_ROWS,
    ]
    scores = score_texts(
        documents(frame, rows), F.col("doc_id") % 5 == 0, 3, 1, broadcast_words
    ).collect()
    assert_unigram_scores(
        scores,
        expected_unigram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 5 == 0
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_probabilities_of_all_short_texts_sum_to_almost_one(frame):
    train_rows = [(-1, text) for text in ["a", "b", "a a", "b a", ""] * 4000]
    held_out_rows = [
        (1, " ".join(words))
        for length in range(9)
        for words in product("ab", repeat=length)
    ]
    scores_df = score_texts(
        documents(frame, [*train_rows, *held_out_rows]),
        F.col("doc_id") > 0,
        states=2,
        iterations=2,
    )
    assert (
        0.97 < sum(10**row.score for row in scores_df.filter("held_out").collect()) <= 1
    )


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, typical):
    result = queries.language_model_scores(spark, typical.folder).collect()
    rows = typical.rows("SELECT doc_id, text FROM documents")
    assert_unigram_scores(
        result,
        expected_unigram_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
        ),
    )
    held_out = [row for row in result if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:5]])
def test_all_tokens_are_out_of_vocabulary_without_training_rows(frame, rows):
    scores = score_texts(documents(frame, rows), F.lit(True), iterations=1).collect()
    assert_unigram_scores(scores, expected_unigram_scores(rows, lambda _: True))
    assert all(math.isfinite(row.score) for row in scores)


def test_saved_model_scores_match_held_out_scores(spark, frame, output):
    rng = random.Random(4)
    words = random_words(4, 300)
    rows = [(100_000 + n, " ".join(rng.choices(words, k=n))) for n in range(80)]
    train_rows = rows[:60]
    held_out_rows = [*rows[60:], *EDGE_CASE_ROWS]
    is_held_out = ~F.col("doc_id").between(100_000, 100_059) | F.col("doc_id").isNull()
    expected_df = (
        score_texts(documents(frame, [*train_rows, *held_out_rows]), is_held_out, 3, 2)
        .filter("held_out")
        .drop("held_out")
    )

    LanguageModel.train(documents(frame, train_rows), output, 3, 2)
    actual_df = LanguageModel(spark, output).score(documents(frame, held_out_rows))
    for actual, expected in zip(
        *(
            df.orderBy("doc_id", "n_tokens").collect()
            for df in (actual_df, expected_df)
        ),
        strict=True,
    ):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=1e-5
        )
