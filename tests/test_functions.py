"""Example-based and property-based tests for column expressions."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemill.functions.numbers import (
    parse_decimal,
    parse_identifier,
    parse_integer,
    weighted_value,
)
from tidemill.functions.text import (
    WHITESPACE,
    normalize_label,
    null_if_missing,
    replace_values,
    trim,
)
from tidemill.plans.benefits.programmes import with_padded_masks
from tidemill.runtime import create_literal_df

few_examples = settings(max_examples=10, deadline=None, database=None)


def evaluate(spark, expression, values):
    df = create_literal_df(spark, [(value,) for value in values], "text string")
    return [value for (value,) in df.select(expression).collect()]


@few_examples
@given(st.lists(st.text(WHITESPACE + "a~!\x00\x7féà​𝒜", max_size=5), min_size=100))
def test_trim_matches_python_strip(spark, texts):
    expected = [text.strip() for text in texts]
    assert evaluate(spark, trim("text"), texts) == expected
    assert evaluate(spark, trim(F.col("text")), texts) == expected


def test_normalize_label_standardizes_values_and_is_idempotent(spark):
    raw_labels = [" Große/Stadt, a ", "grosse-stadt- A", "two  words", None]
    expected = ["GROSSE-STADT- A", "GROSSE-STADT- A", "TWO  WORDS", None]
    assert evaluate(spark, normalize_label("text"), raw_labels) == expected
    assert evaluate(spark, normalize_label("text"), expected) == expected


def test_replace_values_replaces_exact_matches_without_chaining(spark):
    replaced = evaluate(
        spark, replace_values("text", {"a": "b", "b": "c"}), ["a", "b", "A", "aa", None]
    )
    assert replaced == ["b", "c", "A", "aa", None]


def test_null_if_missing_matches_only_exact_tokens(spark):
    assert evaluate(spark, null_if_missing("text"), ["NA", "", " NA", "na"]) == [
        None,
        None,
        " NA",
        "na",
    ]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parse_integer,
            {
                "+7": 7,
                "-007": -7,
                "7.0": None,
                " 7": None,
                "7\n": None,
                "١": None,
                str(2**63): None,
            },
        ),
        (
            parse_decimal,
            {
                ".5": 0.5,
                "5.": 5.0,
                "-1E2": -100.0,
                "1e999": None,
                "NaN": None,
                "1d": None,
                ".": None,
            },
        ),
        (
            parse_identifier,
            {
                "7": 7,
                "7.0": 7,
                "7.5": None,
                "-7": None,
                f"{2**63 - 1}.0": 2**63 - 1,
                "": None,
            },
        ),
    ],
)
def test_numeric_parsing_is_strict(spark, parse, cases):
    assert evaluate(spark, parse("text"), cases) == list(cases.values())


def test_weighted_value_propagates_nulls(spark):
    assert evaluate(spark, weighted_value("text", F.lit(math.pi)), ["2", None]) == [
        2 * math.pi,
        None,
    ]


def collect_padded_masks(spark, programme, masks, **options):
    df = create_literal_df(
        spark,
        [(programme, mask) for mask in masks],
        "programme string, states_mask string",
    )
    return [
        (
            row.padded_mask,
            [
                position
                for position in range(1, 32)
                if row.position_bits >> position - 1 & 1
            ],
        )
        for row in with_padded_masks(df, **options).collect()
    ]


@pytest.mark.parametrize(
    ("programme", "mask", "expected", "positions"),
    [
        ("uf", None, "00000000000000", []),
        ("uf", "NA", "00000000000000", []),
        ("uf", "101", "00000000000101", [12, 14]),
        ("uf", " 101.0 ", "00000000000101", [12, 14]),
        ("uf", "100000000000001", "100000000000001", [1]),
        ("uf", "21", "00000000000021", [14]),
        ("ssbci", "10000000000000000001", "10000000000000000001", [1, 20]),
        ("vbid", "1", "00000000010", [10]),
        ("vbid", "10000000001", "10000000001", [1, 11]),
        ("vbid", "01000000001", "10000000010", [1, 10]),
        ("vbid", "100000000011", "1000000000110", [1, 11]),
    ],
)
def test_masks_are_padded_and_decoded(spark, programme, mask, expected, positions):
    assert collect_padded_masks(spark, programme, [mask]) == [(expected, positions)]


def test_trust_width_does_not_shift_full_width_masks(spark):
    actual = collect_padded_masks(
        spark, "vbid", ["01000000001", "1000000001"], trust_width=True
    )
    assert actual == [("01000000001", [2, 11]), ("10000000010", [1, 10])]


@few_examples
@given(st.lists(st.from_regex(r" ?[0012]{0,23}(\.0)?x?", fullmatch=True), min_size=50))
def test_mask_padding_matches_python_int_round_trip(spark, masks):
    numbers = [
        int(mask.split(".")[0]) if re.fullmatch(r" ?\d+(\.0)?", mask) else 0
        for mask in masks
    ]
    assert [mask for mask, _ in collect_padded_masks(spark, "ssbci", masks)] == [
        f"{number:020}" for number in numbers
    ]
