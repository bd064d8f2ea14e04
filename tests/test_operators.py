"""Unit tests for the generic DataFrame operators."""

import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset
from tidemill.operators import (
    aggregates,
    columns,
    filters,
    joins,
    ordering,
    quality,
    reshape,
)
from tidemill.operators.components import connected_components
from tidemill.operators.constraints import Field, TableSpec, assign_ids, conform
from tidemill.operators.holdout import held_out
from tidemill.operators.merge import with_first_loaded_at, latest_versions
from tidemill.operators.quality import Check, Severity


def test_column_names_are_literal_and_case_sensitive(frame):
    df = columns.trim_headers(
        frame("a int, b int, c int, d int", (1, 2, 3, 4)).toDF(
            " a.b ", "buy", "Buy", "x`y"
        )
    )
    assert columns.drop_if_present(df, ["buy", "absent"]).first().asDict() == {
        "a.b": 1,
        "Buy": 3,
        "x`y": 4,
    }
    assert row_multiset(columns.project(df, ["x`y", "a.b"])) == row_multiset([(4, 1)])
    assert columns.rename(df, {"a.b": "buy", "buy": "a.b"}).columns == [
        "buy",
        "a.b",
        "Buy",
        "x`y",
    ]
    with pytest.raises(ValueError, match="BUY, z"):
        columns.project(df, ["BUY", "a.b", "z"])


def test_cleaning_operators_change_only_targeted_values(frame):
    df = frame(
        "id string, text string, number double",
        (" k ", "\t", math.nan),
        (None, None, None),
    )
    assert row_multiset(columns.fill_nulls_with_zero(df)) == row_multiset(
        [(" k ", "\t", 0.0), ("0", "0", 0.0)]
    )
    assert row_multiset(
        columns.trim_strings(filters.drop_blank_rows(df), keep=["id"]).drop("number")
    ) == row_multiset([(" k ", "")])


def test_row_total_skips_nulls(frame):
    totals_df = columns.with_row_total(
        frame("a double, b int", (1.5, 2), (None, 2), (None, None)), ["a", "b"], "sum"
    )
    assert [row.sum for row in totals_df.collect()] == [3.5, 2.0, 0.0]


def test_within_period_keeps_only_fully_contained_weeks(frame):
    weeks = [
        (date(2024, 1, start), end and date(2024, 1, end))
        for start, end in ((2, 9), (1, 7), (3, 10), (2, None))
    ]
    filtered_df = filters.within_period(
        frame("a date, b date", *weeks), "a", "b", date(2024, 1, 2), date(2024, 1, 9)
    )
    assert row_multiset(filtered_df) == row_multiset(weeks[:1])


def test_joins_are_null_safe(frame):
    df = frame("k string", ("a",), (None,), ("",))
    keys_df = frame("k string", (None,), (None,), ("a",))
    assert row_multiset(joins.semi_join(df, keys_df, ["k"])) == row_multiset(
        [("a",), (None,)]
    )
    assert row_multiset(joins.anti_join(df, keys_df, ["k"])) == row_multiset([("",)])
    assert row_multiset(
        joins.join_on_pairs(df, keys_df.toDF("j"), ["k"], ["j"])
    ) == row_multiset([("a", "a"), *[(None, None)] * 2])


def test_enrich_lookup_deduplicates_lookup_rows_and_suffixes_overlapping_columns(frame):
    lookup_df = frame("k int, v string", (1, "x"), (1, "x"), (1, "y"))
    enriched_df = joins.enrich_lookup(
        frame("k int, v string", (1, "a"), (2, "b")), lookup_df, ["k"]
    )
    assert enriched_df.columns == ["k", "v_x", "v_y"]
    assert row_multiset(enriched_df) == row_multiset(
        [(1, "a", "x"), (1, "a", "y"), (2, "b", None)]
    )


def test_sum_aggregations_differ_in_null_handling(frame):
    df = frame(
        "z string, a string, n int",
        ("k", "k", 1),
        ("k", "k", 2),
        (None, "k", 4),
        ("e", "e", None),
    )
    assert row_multiset(aggregates.group_sum(df, ["z"], "n")) == row_multiset(
        [("k", 3), (None, 4), ("e", None)]
    )
    assert row_multiset(
        aggregates.sum_by_non_null_keys(df, ["z"], "n")
    ) == row_multiset([("k", 3), ("e", 0)])
    assert row_multiset(aggregates.sum_all_by(df, ["z"])) == row_multiset(
        [("k", 3), (None, 4), ("e", 0)]
    )
    assert row_multiset(aggregates.reaggregate_measures(df, ["n"])) == row_multiset(
        [("k", "k", 3), ("e", "e", 0)]
    )
    assert ("k", None, 4) in row_multiset(
        aggregates.reaggregate_measures(df, ["n"], keep_null_keys=True)
    )


def test_unpivot_pivot_round_trip_fills_missing_values_with_zero(frame):
    wide_df = frame("id int, `a.b` double, `c d` int", (1, math.nan, 2), (2, 0.5, None))
    long_df = reshape.unpivot_non_id_columns(wide_df, ["id"])
    assert row_multiset(long_df) == row_multiset(
        [(1, "a.b", None), (1, "c d", 2.0), (2, "a.b", 0.5), (2, "c d", None)]
    )
    pivoted_df = reshape.pivot_sum(
        long_df, ["id"], "variable", "value", ["a.b", "c d", "absent"]
    )
    assert row_multiset(pivoted_df) == row_multiset(
        [(1, 0.0, 2.0, 0.0), (2, 0.5, 0.0, 0.0)]
    )


def test_union_by_name_aligns_columns_and_keeps_duplicates(frame):
    union_df = reshape.union_by_name(
        [
            frame("a int, b int", (1, 2)),
            frame("b int, a int", (2, 1)),
            frame("b int", (3,)),
        ]
    )
    assert row_multiset(union_df) == row_multiset([(1, 2), (1, 2), (None, 3)])


def test_ungrouped_preview_sorts_nulls_last(frame):
    assert row_multiset(
        ordering.preview(frame("a int", (None,), (5,), (4,)), 2, ["a"])
    ) == row_multiset([(1, 4), (2, 5)])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("within", [[], ["kind"]])
def test_row_numbers_are_consecutive_across_partitions(frame, within):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), value)
        for value in rng.sample(range(10_000), 2_000)
    ]
    numbered = ordering.number_rows(
        frame("kind string, value int", *rows), [F.desc("value")], "n", within
    ).collect()
    assert len(numbered) == len(rows)
    for kind in ("hot", "a", None):
        group = sorted(
            (row for row in numbered if row.kind == kind or not within),
            key=lambda row: -row.value,
        )
        assert [row.n for row in group] == list(range(1, len(group) + 1))


def test_assign_ids_continues_from_max_id_per_dimension(frame):
    existing_df = frame(
        "kind string, name string, id bigint", ("x", "b", 1), ("x", None, 5)
    )
    members_df = frame(
        "kind string, name string",
        *(("x", name) for name in ("c", "a", "b", "a", None)),
        ("y", "b"),
    )
    new_members_df = assign_ids(members_df, existing_df, ["name"], "id", "kind")
    assert row_multiset(new_members_df) == row_multiset(
        [("x", "a", 6), ("x", "c", 7), ("y", "b", 1)]
    )


def test_conform_casts_valid_rows_and_reports_violations(frame):
    spec = TableSpec(
        "t",
        (Field("a b", "A", length=2), Field("n", "N", "int"), Field("free", "Free")),
    )
    raw_df = frame(
        "`a b` string, n string, free string, extra int",
        ("é𝒜", " 7 ", "long", 1),
        ("abc", "7.0", None, 2),
    )
    valid_df, rejected_df = conform(raw_df, spec)
    assert row_multiset(valid_df) == row_multiset([("é𝒜", 7, "long", 1)])
    assert row_multiset(rejected_df.first().misfits) == row_multiset(
        [("a b", "abc", "too_long"), ("n", "7.0", "not_int")]
    )
    with pytest.raises(ValueError, match="missing columns: n"):
        conform(raw_df.drop("n"), spec)


def test_merge_is_order_independent_and_idempotent(frame):
    schema = "k int, v string, loaded_at timestamp_ntz"
    early = datetime(2023, 1, 1)
    late = datetime(2024, 1, 1)
    batches = [
        frame(schema, (1, "old", early)),
        frame(schema, (1, None, late), (2, "a", late), (2, "b", late)),
    ]
    for order in ([0, 1], [1, 0, 1, 0]):
        target_df = frame(f"{schema}, first_loaded_at timestamp_ntz")
        for i in order:
            target_df = latest_versions(
                target_df.unionByName(with_first_loaded_at(batches[i])),
                ["k"],
                ["loaded_at"],
            )
        assert row_multiset(target_df) == row_multiset(
            [(1, None, late, early), (2, "b", late, late)]
        )


def test_warning_does_not_fail_quality_gate(frame):
    df = frame("period string, k int, n int", ("a", 1, 5), ("a", 1, 6), ("b", None, 7))
    periods_df = frame("period string", ("a",), ("b",), ("c",))
    checks = [
        Check(1, "unique", Severity.WARN, quality.check_unique(df, "period", ["k"])),
        Check(
            2,
            "filled",
            Severity.HOLD,
            quality.check_not_null(df, "period", "k", [], "n"),
        ),
    ]
    summary_df = quality.evaluate_quality_gate(checks, periods_df)
    failures_df = summary_df.filter("NOT passed").select(
        "period", "check_no", "violations"
    )
    assert row_multiset(failures_df) == row_multiset([("a", 1, 2), ("b", 2, 1)])
    assert set(row_multiset(summary_df.select("period", "gate_open"))) == {
        ("a", True),
        ("b", False),
        ("c", True),
    }


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_chain_star_and_random_graphs(frame, capsys):
    rng = random.Random(5)
    chain = rng.sample(range(-(10**12), 10**12), 600)
    edges = [("chain", src, dst) for src, dst in zip(chain, chain[1:], strict=False)]
    edges += [("hub", 500, node) for node in range(1_000)]
    edges += [("random", rng.randrange(900), rng.randrange(900)) for _ in range(500)]

    components = {}
    for graph, src, dst in edges:
        merged = components.get((graph, src), {src}) | components.get(
            (graph, dst), {dst}
        )
        components.update({(graph, node): merged for node in merged})
    expected = [
        (graph, node, min(nodes))
        for (graph, node), nodes in components.items()
        if node != min(nodes)
    ]
    roots_df = connected_components(
        frame("g string, a bigint, b bigint", *edges).repartition(8), edges_per_task=300
    )
    assert row_multiset(roots_df) == row_multiset(expected)

    # If the size estimate grew with each iteration, query planning would hang on a longer chain.
    roots_df.explain("cost")
    assert re.search(r"sizeInBytes=[0-9.]+ KiB", capsys.readouterr().out)


@pytest.mark.parametrize("size", [8, 35, 20_000])
def test_holdout_fraction_is_about_20_percent_at_any_size(spark, size):
    df = spark.range(size)
    assert df.filter(held_out(df, ["id"])).count() / size == pytest.approx(
        0.2, abs=0.05
    )
