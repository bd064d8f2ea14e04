"""Test near-duplicate detection and passage deduplication against brute-force pairwise comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    replace_words,
    folded_words,
    collect_ids_and_texts,
    random_words,
    shingles,
)
from tests.support import row_multiset
from tidemill.llm import queries, similarity
from tidemill.llm.minhash import compute_signatures
from tidemill.llm.near_dedup import (
    LSHForest,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidemill.llm.passage_dedup import (
    LSHBanding,
    remove_passages,
    find_duplicate_passages,
)
from tidemill.llm.similarity import Similarity, find_similarity_components
from tidemill.llm.staging import staging


def assign_doc_ids(texts):
    return [(index * 7919 % 8999, " ".join(words)) for index, words in enumerate(texts)]


def make_variants(words, count, edit_counts, prefix):
    rng = random.Random(prefix)
    return [
        replace_words(
            words,
            rng.sample(range(len(words)), rng.choice(edit_counts)),
            f"{prefix}{n}",
        )
        for n in range(count)
    ]


def expected_groups(rows, width):
    shingle_sets = [shingles(folded_words(text), width) for _, text in rows]
    labels = brute_force_components(shingle_sets)
    ids_by_label = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label].add(doc_id)
    return [
        (row[0], len(s), min(ids_by_label[label] - {None}, default=None))
        for row, s, label in zip(rows, shingle_sets, labels)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_groups_match_brute_force(frame):
    chain = random_words(1, 400)
    star_center = random_words(2, 150)
    omitted_center = random_words(3, 150)
    threshold_case = random_words(4, 104)
    texts = [
        *(chain[start : start + 100] for start in range(0, 300, 9)),
        *[star_center] * 150,
        *make_variants(star_center, 150, [1, 2, 3, 4, 6], "s"),
        star_center[:125],
        *make_variants(omitted_center, 120, [2, 3], "h"),
        threshold_case,
        threshold_case[:84],
        threshold_case[21:],
        *(random_words(seed, seed % 9) for seed in range(10, 60)),
        ["Short", "TEXT"],
        ["short\n", "text"],
    ]
    rows = [*assign_doc_ids(texts), *EDGE_CASE_ROWS]
    groups_df = near_duplicate_groups(documents(frame, rows))
    assert row_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id")
    ) == row_multiset(expected_groups(rows, 5))


def test_query_matches_brute_force_on_four_word_shingles(spark, typical):
    groups = expected_groups(typical.rows("SELECT doc_id, text FROM documents"), 4)
    expected = [(*row, row[0] == row[2]) for row in groups]
    assert row_multiset(
        queries.near_duplicate_components(spark, typical.folder)
    ) == row_multiset(expected)


def test_large_candidate_group_preserves_edges_across_tiles(spark, frame):
    rng = random.Random(5)
    shingle_sets = [
        {*rng.sample(range(60), 54), *range(100 * node, 100 * node + 2)}
        for node in range(1, 121)
    ]
    rows = [
        (node, len(shingle_set), list(shingle_set))
        for node, shingle_set in enumerate(shingle_sets)
    ]
    shingles_df = frame("node bigint, size bigint, shingles array<bigint>", *rows)
    candidates_df = shingles_df.selectExpr("node AS a", "node AS b", "true AS crowded")
    with staging(spark) as stage:
        roots_df = find_similarity_components(
            candidates_df,
            shingles_df,
            Similarity(threshold=0.83),
            stage,
            tile_shingles=4000,
        )
        root_by_node = {row.node: row.root for row in roots_df.collect()}
    expected = brute_force_components(shingle_sets, percent=83)
    assert 10 < len(set(expected)) < 110
    assert [root_by_node.get(node, node) for node in range(120)] == expected


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    frame, monkeypatch
):
    pair_counts = []
    verify_pairs = similarity._verified
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda df, *args: pair_counts.append(df.count()) or verify_pairs(df, *args),
    )
    original = random_words(6, 200)
    docs = documents(
        frame,
        assign_doc_ids([original, *make_variants(original, 2999, [1, 2, 3, 4], "v")]),
    )
    assert near_duplicate_groups(docs).filter("is_first").count() == 1
    assert sum(pair_counts) < 12 * 3000


def test_keeps_one_row_per_group_and_preserves_columns(frame):
    words = random_words(7, 100)
    duplicates = [
        (5, " ".join(words)),
        (3, " ".join(replace_words(words, [50], "x"))),
        (None, " ".join(words).upper()),
    ]
    result = collect_ids_and_texts(
        drop_near_duplicates(documents(frame, [*duplicates, *EDGE_CASE_ROWS]))
    )
    assert row_multiset(result) == row_multiset({duplicates[1], *EDGE_CASE_ROWS})


def test_minhash_collision_rate_matches_jaccard_similarity():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (2000, 100))
    left, right = (
        compute_signatures(subset.ravel(), 90 * np.arange(2001), 64)
        for subset in (values[:, :90], values[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (left == right).reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.8**4, abs=0.015
    )


def test_lsh_parameters_are_tuned_to_threshold():
    assert LSHForest().trees == 31 and LSHForest(Similarity(threshold=1.0)).trees == 1
    assert LSHBanding.tuned(0.8) == LSHBanding(bands=14, rows=4)
    with pytest.raises(ValueError, match="can't reach"):
        LSHBanding.tuned(0.01)


def expected_removed_positions(rows):
    """Return the word positions to remove from each row by checking all sliding windows and paragraph pairs."""
    spans, paragraphs = [], []
    for row in rows:
        words, start = folded_words(row[1]), 0
        spans += [
            (row, pos, pos + 50, hash(tuple(words[pos : pos + 50])))
            for pos in range(len(words) - 49)
        ]
        for line in map(folded_words, (row[1] or "").split("\n")):
            paragraphs += [(row, start, start + len(line), shingles(line, 5))] * (
                len(line) >= 50
            )
            start += len(line)
    spans += [
        (*paragraph[:3], f"class {label}")
        for paragraph, label in zip(
            paragraphs, brute_force_components([p[3] for p in paragraphs])
        )
    ]

    ids_by_label = defaultdict(set)
    removed_positions = defaultdict(set)
    for row, _, _, label in spans:
        ids_by_label[label].add(row[0])
    for row, start, end, label in spans:
        if row[0] != min(ids_by_label[label] - {None}, default=None):
            removed_positions[row].update(range(start, end))
    return removed_positions


@pytest.mark.usefixtures("many_partitions")
def test_removes_duplicate_passages_at_any_offset_except_in_first_document(frame):
    passage = random_words(11, 50)
    paragraph = random_words(12, 120)
    wrapped = [*passage[:20], "\n", *passage[20:]]
    texts = [
        *(
            [
                *random_words(100 + n, n),
                *(wrapped if n % 2 else passage),
                *random_words(200 + n, 3 * n % 70),
            ]
            for n in range(40)
        ),
        [*random_words(13, 30), *passage[:49], *random_words(14, 30)],
        *(
            [
                *random_words(300 + n, 9),
                "\n",
                *replace_words(paragraph, [38 + n, 80], f"e{n}"),
                "\n",
                "tail",
            ]
            for n in range(8)
        ),
        paragraph,
        [*random_words(15, 60), "\n", *random_words(15, 60)],
        ["echo"] * 300,
        ["echo"] * 70,
    ]
    rows = [
        *assign_doc_ids(texts),
        (None, " ".join(passage).upper()),
        *[(9100, " ".join(paragraph))] * 2,
        *EDGE_CASE_ROWS,
    ]
    docs = documents(frame, rows)
    result = collect_ids_and_texts(remove_passages(docs, find_duplicate_passages(docs)))

    removed_positions = expected_removed_positions(rows)
    assert len(removed_positions) == 50
    expected = [
        (
            row[0],
            *(
                word
                for pos, word in enumerate(folded_words(row[1]))
                if pos not in removed_positions.get(row, ())
            ),
        )
        for row in rows
    ]
    assert row_multiset(
        (doc_id, *folded_words(text)) for doc_id, text in result
    ) == row_multiset(expected)
    assert {row for row in rows if row not in removed_positions} <= set(result)


def test_passage_removal_preserves_other_whitespace_and_records_source(frame):
    docs = frame(
        "doc_id bigint, text string", (1, "a b c d"), (2, " x\t a  B c\nd \ny  z\n")
    )
    result = (
        remove_passages(docs, find_duplicate_passages(docs, min_words=3), "passages")
        .filter("doc_id = 2")
        .first()
    )
    assert (result.text, list(map(tuple, result.passages))) == (
        " x\t y  z\n",
        [(1, 5, 1)],
    )


def test_no_long_passage_remains_in_multiple_documents(spark, typical):
    result = queries.deduplicated_passages(spark, typical.folder).collect()
    texts = dict(typical.rows("SELECT doc_id, text FROM documents"))
    doc_id_by_hash = {}
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert 0.05 < np.mean([row.has_repeats for row in result]) < 0.4
    for row in result:
        words = folded_words(texts[row.doc_id])
        removed_positions = {
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        }
        assert folded_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert row.n_removed_words == len(removed_positions) and all(
            source_id < row.doc_id for source_id in row.source_doc_ids
        )
        for pos in range(len(words) - 49):
            if not removed_positions.issuperset(range(pos, pos + 50)):
                assert (
                    doc_id_by_hash.setdefault(
                        hash(tuple(words[pos : pos + 50])), row.doc_id
                    )
                    == row.doc_id
                )


def test_passage_dedup_handles_empty_input(frame):
    docs = documents(frame, [])
    assert (
        collect_ids_and_texts(remove_passages(docs, find_duplicate_passages(docs)))
        == []
    )
