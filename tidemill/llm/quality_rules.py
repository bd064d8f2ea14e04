"""Rule-based quality filtering as a short-circuit cascade, using only Spark expressions and no shuffle.

Each rule's cost and rejections are profiled on a sample, and rules run in descending order of rejections per second.
The order affects the amount of work and which rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import evaluate_once, text_or_empty
from tidemill.llm.staging import staging

SAMPLE_DOCUMENTS = 2000
REPEAT_WINDOW = 5

# Timings below this are noise.
_MIN_COST_SECONDS = 0.005


def words(text: Column) -> Column:
    """Split a text into words."""
    return F.array_remove(F.split(text, r"\s"), "")


def word_char_count(word_list: Column) -> Column:
    """Count the total characters across all words."""
    return F.length(F.array_join(word_list, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Count the characters that are common in markup and rare in prose."""
    return _match_count(text, "[#*$%&|<>]")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return evaluate_once(
        _non_blank_lines(text),
        lambda lines: _array_size(lines) - _array_size(F.array_distinct(lines)),
    )


def repeated_word_count(word_list: Column, width: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once in the text.

    Most texts have no duplicate n-gram hashes and short-circuit. Otherwise, each n-gram is encoded as one sort key,
    with its hash in the high digits and its start in the low digits. Sorting makes equal n-grams adjacent, keeping very
    long texts at O(n log n). Adjacent n-grams are then compared word by word.
    """

    def build_ngrams(tokens: Column) -> Column:
        count = F.greatest(F.size(tokens) - width + 1, F.lit(0))
        return F.arrays_zip(
            *(F.slice(tokens, offset + 1, count) for offset in range(width))
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        count = F.size(ngrams)

        def match_pair(key: Column, next_key: Column) -> Column:
            starts = [(k % count).cast("int") for k in (key, next_key)]
            return F.when(
                (next_key - key < count) & (ngrams[starts[0]] == ngrams[starts[1]]),
                F.array(*starts),
            )

        def match_adjacent(keys: Column) -> Column:
            return F.array_compact(
                F.zip_with(
                    F.slice(keys, 1, count - 1), F.slice(keys, 2, count - 1), match_pair
                )
            )

        def find_duplicates(hashes: Column) -> Column:
            keys = F.transform(
                hashes,
                lambda value, start: F.call_function("div", value, count) * count
                + start,
            )
            return F.when(
                F.size(F.array_distinct(hashes)) < count,
                F.flatten(evaluate_once(F.sort_array(keys), match_adjacent)),
            )

        return evaluate_once(
            F.transform(
                ngrams, lambda ngram: F.shiftrightunsigned(F.xxhash64(ngram), 2)
            ),
            find_duplicates,
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)

    starts = F.sort_array(
        evaluate_once(evaluate_once(word_list, build_ngrams), find_repeat_starts)
    )
    return F.coalesce(evaluate_once(starts, count_covered_words), F.lit(0))


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")


def _match_count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _exceeds_line_match_ratio(text: Column, pattern: str, max_ratio: float) -> Column:
    """Check whether the fraction of non-blank lines matching ``pattern`` exceeds ``max_ratio``."""

    def exceeds_ratio(lines: Column) -> Column:
        return F.size(
            F.filter(lines, lambda line: line.rlike(pattern))
        ) > max_ratio * F.size(lines)

    return evaluate_once(_non_blank_lines(text), exceeds_ratio)


def _has_abnormal_word_length(word_list: Column) -> Column:
    return evaluate_once(
        word_char_count(word_list),
        lambda n_chars: ~n_chars.between(
            2 * _array_size(word_list), 15 * _array_size(word_list)
        ),
    )


def _has_few_alphabetic_words(word_list: Column) -> Column:
    # The cheap check for a leading a-z skips the regex for most words.
    alphabetic_words = F.filter(
        word_list, lambda word: ((word >= "a") & (word < "{")) | word.rlike(r"\p{L}")
    )
    return F.size(alphabetic_words) < 0.6 * F.size(word_list)


def _has_excessive_word_repeats(word_list: Column) -> Column:
    consecutive_repeats = F.filter(
        word_list, lambda word, i: word == F.get(word_list, i - 1)
    )
    return F.size(consecutive_repeats) > 0.4 * F.size(word_list)


@dataclass(frozen=True)
class QualityRule:
    """A named predicate over a text and its words that is true when the document is rejected."""

    name: str
    rejects: Callable[[Column, Column], Column]


STYLE_RULES = (
    QualityRule(
        "symbols", lambda text, word_list: symbol_count(text) > 0.25 * F.size(word_list)
    ),
    QualityRule(
        "capitals", lambda text, _: _match_count(text, r"\p{Lu}") > 0.3 * F.length(text)
    ),
    QualityRule(
        "word_length", lambda _, word_list: _has_abnormal_word_length(word_list)
    ),
    QualityRule("not_words", lambda _, word_list: _has_few_alphabetic_words(word_list)),
    QualityRule("stutter", lambda _, word_list: _has_excessive_word_repeats(word_list)),
    QualityRule(
        "duplicate_lines",
        lambda text, _: duplicate_lines(text) > 0.4 * F.size(_non_blank_lines(text)),
    ),
    QualityRule(
        "bullet_lines",
        lambda text, _: _exceeds_line_match_ratio(text, r"^\s*[-*•]\s", 0.9),
    ),
    QualityRule(
        "cut_off_lines",
        lambda text, _: _exceeds_line_match_ratio(
            text, r"(?s)^.*+(?<=(\.{3}|…)\s{0,8})", 0.3
        ),
    ),
)
RULES = (
    QualityRule(
        "too_short", lambda _, word_list: _is_too_short(_array_size(word_list))
    ),
    QualityRule(
        "repetition",
        lambda _, word_list: _is_repetitive(
            repeated_word_count(word_list), _array_size(word_list)
        ),
    ),
    *STYLE_RULES,
)


def _is_too_short(n_words: Column) -> Column:
    return n_words < 10


def _is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > 20 * n_words


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its runtime on the sample and the number of sampled rows it is first to reject."""

    rule: QualityRule
    seconds: float
    rejections: int


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[CascadeStep]:
    """Profile the rules on a random sample of about ``sample_documents`` rows and order them by the results."""
    texts = docs.select(text_or_empty().alias("text"))
    sampled_texts = texts.sample(
        min(1.0, sample_documents / max(texts.count(), 1)), seed=0
    ).hint("rebalance")
    with staging(docs.sparkSession) as stage:
        sample = stage(sampled_texts.withColumn("words", words(F.col("text"))))
        predicates = {
            rule: rule.rejects(sample["text"], sample["words"]) for rule in rules
        }
        failed_rules = F.array_compact(
            F.array(*(F.when(expr, rule.name) for rule, expr in predicates.items()))
        )
        outcomes = {
            frozenset(names): count
            for names, count in sample.groupBy(failed_rules).count().collect()
        }
        overhead = _time_rule(sample, sample["text"].isNull())
        costs = {
            rule: max(_time_rule(sample, expr) - overhead, _MIN_COST_SECONDS)
            for rule, expr in predicates.items()
        }
    return order_rules(costs, outcomes)


def order_rules(
    costs: Mapping[QualityRule, float], outcomes: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Greedily order rules by most rejections per second among the rows that pass all earlier rules.

    ``outcomes`` maps each set of failed rule names to its row count. Ties favor the cheaper rule.
    """
    cascade, remaining = [], dict(costs)
    while remaining:
        steps = [
            CascadeStep(
                rule,
                seconds,
                sum(count for names, count in outcomes.items() if rule.name in names),
            )
            for rule, seconds in remaining.items()
        ]
        best = max(
            steps, key=lambda step: (step.rejections / step.seconds, -step.seconds)
        )
        outcomes = {
            names: count
            for names, count in outcomes.items()
            if best.rule.name not in names
        }
        cascade.append(best)
        del remaining[best.rule]
    return cascade


def apply_cascade(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add or replace ``rejected_by``: the first rule that rejects the row, or null. Later rules are not evaluated."""
    text = text_or_empty()
    return docs.withColumn(
        "rejected_by",
        evaluate_once(
            words(text), lambda word_list: _first_rejection(cascade, text, word_list)
        ),
    )


def quality_report(
    docs: DataFrame, rules: Sequence[QualityRule] = STYLE_RULES
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for every row.

    ``base_failed`` flags rows with fewer than 10 words (including null or empty text) or with over 20% of their words
    in repeated 5-grams. For all other rows, the cascade of ``rules`` determines ``kept``. Each row is evaluated
    independently.
    """
    cascade = plan_cascade(docs, rules)
    text, word_list = F.col("text"), F.col("words")
    metrics = {
        "n_words": _array_size(word_list),
        "word_chars": word_char_count(word_list),
        "n_symbols": symbol_count(text),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_word_count(word_list),
    }
    with_metrics = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", words(text))
        .withColumns(metrics)
    )
    base_failed = _is_too_short(F.col("n_words")) | _is_repetitive(
        F.col("n_repeat_words"), F.col("n_words")
    )
    is_kept = F.when(base_failed, False).otherwise(
        _first_rejection(cascade, text, word_list).isNull()
    )
    return with_metrics.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), is_kept.alias("kept")
    )


def _first_rejection(
    cascade: Sequence[CascadeStep], text: Column, word_list: Column
) -> Column:
    rejections = [
        F.when(step.rule.rejects(text, word_list), step.rule.name) for step in cascade
    ]
    return F.coalesce(*rejections, F.lit(None).cast("string"))


def _time_rule(sample: DataFrame, predicate: Column) -> float:
    start_time = time.perf_counter()
    sample.select(predicate).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time
