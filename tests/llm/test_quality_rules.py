"""Tests for quality metrics against a Python reference, and for cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    get_physical_plan,
    random_words,
    split_words,
)
from tests.support import row_multiset
from tidemill.llm import queries
from tidemill.llm.quality_rules import (
    RULES,
    QualityRule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
    quality_report,
)


def expected_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_metrics_match_reference(frame):
    rng = random.Random(2)
    parts = ["a ", "a ", "b ", "A\n", "😀# ", "\r\n", " "]
    rows = [
        *((n, "".join(rng.choices(parts[: 2 + n % 6], k=n % 70))) for n in range(400)),
        *EDGE_CASE_ROWS,
    ]
    report = quality_report(documents(frame, rows)).collect()
    assert row_multiset(row[:-1] for row in report) == row_multiset(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in report if row.base_failed)


def test_each_rule_rejects_its_target_defect_in_any_order(frame):
    # Synthetic data: one valid text, plus variants with one defect each.
    words = random_words(1, 60)
    lines = [" ".join(words[i : i + 10]) for i in range(0, 60, 10)]
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:9]),
        "repetition": " ".join(words + words[:20]),
        "symbols": "### ".join(words),
        "capitals": " ".join(words).upper(),
        "word_length": " ".join(word * 5 for word in words),
        "not_words": " ".join(f"{word} {100 + n}" for n, word in enumerate(words)),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": "\nshare\nprint\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
    }
    docs = documents(frame, list(enumerate(texts.values())))
    cascade = plan_cascade(docs)
    assert {step.rule: step.rejections for step in cascade} == dict.fromkeys(RULES, 1)
    for steps in (cascade, cascade[::-1]):
        result_df = apply_cascade(docs, steps)
        assert {row.rejected_by: row.text for row in result_df.collect()} == texts
        assert len(collect_ids_and_texts(result_df.drop("rejected_by"))) == len(texts)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, overlapping, expensive, noop = rules = [
        QualityRule(name, None) for name in ("cheap", "overlapping", "dear", "idle")
    ]
    costs = dict(zip(rules, [1.0, 2.0, 10.0, 0.1], strict=True))
    outcomes = {
        frozenset({"cheap", "overlapping"}): 50,
        frozenset({"overlapping"}): 2,
        frozenset({"dear"}): 30,
    }
    steps = order_rules(costs, outcomes)
    assert [(step.rule, step.rejections) for step in steps] == [
        (cheap, 50),
        (expensive, 30),
        (overlapping, 2),
        (noop, 0),
    ]


def test_slow_rule_is_ordered_after_fast_rule(frame):
    slow = QualityRule(
        "slow", lambda text, _: F.sha2(F.repeat(text, 200_000), 512).isNotNull()
    )
    quick = QualityRule("quick", lambda text, _: text.isNotNull())
    docs = documents(frame, [(n, f"text number {n:020}") for n in range(100)])
    assert [step.rule for step in plan_cascade(docs, [slow, quick])] == [quick, slow]


def test_cascade_short_circuits_on_first_rejection(frame):
    raising_rule = QualityRule(
        "trap",
        lambda text, _: F.when(text == "junk", F.raise_error("reached")).otherwise(
            False
        ),
    )
    cascade = [
        CascadeStep(QualityRule("junk", lambda text, _: text == "junk"), 0, 0),
        CascadeStep(raising_rule, 0, 0),
    ]
    result_df = apply_cascade(
        documents(frame, [(1, "junk"), (2, "fine"), (3, None)]), cascade
    )
    assert dict(result_df.select("doc_id", "rejected_by").collect()) == {
        1: "junk",
        2: None,
        3: None,
    }


def test_query_matches_labels_without_python_udfs_or_shuffle(spark, typical):
    report = queries.quality_verdicts(spark, typical.folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report))
    labels = dict(typical.rows("SELECT doc_id, quality FROM labels"))
    predictions = report.where("NOT base_failed").collect()
    matches = [
        row.kept == labels[row.doc_id] for row in predictions if row.doc_id in labels
    ]
    assert sum(matches) >= 0.99 * len(matches) > 300


def test_empty_input_returns_empty_report(frame):
    assert quality_report(documents(frame, [])).isEmpty()
