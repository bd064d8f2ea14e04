"""Tests for query plan properties that affect scalability: predicate pushdown, shuffles and data skew."""

import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, read_parquet_files
from tidemill.operators.aggregates import duplicate_rows, group_sum, partitioned_sum
from tidemill.operators.constraints import foreign_key_violations, load_outcomes
from tidemill.operators.joins import enrich_lookup
from tidemill.operators.ordering import number_rows
from tidemill.plans.benefits import queries as benefits
from tidemill.plans.benefits.inputs import ScoringInputs
from tidemill.plans.benefits.programmes import UF, with_padded_masks
from tidemill.plans.benefits.scoring import listing_scores, score_positions
from tidemill.plans.corpus.stamping import stamp_files
from tidemill.plans.enrollment.tables import CLIENTS
from tidemill.plans.media import queries as media
from tidemill.plans.media.checks import find_unbranded_rows
from tidemill.plans.media.extract import EXTRACT_KEYS, filter_quarter_rows
from tidemill.plans.media.mappings import read_hierarchy, read_products
from tidemill.plans.media.weekly import weekly_rows
from tidemill.runtime import materialize
from tidemill.sources.parquet_files import write_clustered
from tidemill.sources.tables import SCHEMAS, load_table

ROWS = 90_000


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot(spark, settings):
    """Return a skewed DataFrame (a third of the rows have key 0) and scale AQE thresholds down to kilobytes."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Scale the partitioned_sum task size and skew threshold for thousands of rows instead of millions."""
    monkeypatch.setattr("tidemill.operators.aggregates._TASK_ROWS", 2_000)
    monkeypatch.setattr("tidemill.operators.aggregates._CROWDED_BUCKET_ROWS", 500)


@pytest.fixture
def delivery(spark):
    """Return a week of synthetic delivery: 10 campaigns in 100 markets each, every row duplicated, all targets null."""
    column_exprs = dict.fromkeys(EXTRACT_KEYS, "'x'") | {
        "campaign_id": "id % 10",
        "buy": "string(id % 10)",
        "dma": "string(id % 1000)",
        "brand": "'x_OMD'",
        "bda_start_week": "DATE '2021-06-14'",
        "bda_end_week": "DATE '2021-06-20'",
        "campaign_target": "string(NULL)",
        "impressions": "1L",
    }
    return spark.range(2_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


@pytest.fixture
def mappings(frame):
    """Return lookup tables that map the delivery's product code to two brands and campaign 0 to three events."""
    return {
        "product_map": frame(
            SCHEMAS["product_map"], ("x", "A", "FY22Q1"), ("x", "B", "FY22Q1")
        ),
        "campaign_hierarchy": frame(
            SCHEMAS["campaign_hierarchy"], *((0, event, *"abcdefgh") for event in "EFG")
        ),
    }


def groups_whole_rows_in_the_scan(plan):
    """Return whether the ad_delivery scan stage also hash-aggregates on the wide grouping key."""
    before_scan, _ = re.split(r"FileScan.*ad_delivery", plan, maxsplit=1)
    scan_stage = before_scan.rpartition("Exchange hashpartitioning")[2]
    return re.search(r"Aggregate.*campaign_name", scan_stage) is not None


def max_partition_rows(df):
    """Return the row count of the largest partition. All columns are hashed to prevent column pruning."""
    by_partition = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("cells")
    ).groupBy("task")
    return max(
        row_count
        for _, row_count, _ in by_partition.agg(F.count("*"), F.max("cells")).collect()
    )


def client_outcomes(rows):
    clients_df = rows.selectExpr(
        "key AS client_id", "text AS client_name", "true AS is_predicted"
    )
    return load_outcomes(clients_df, CLIENTS, clients_df.limit(0))


HOT_KEY_OPERATORS = {
    "duplicate_rows": lambda rows: duplicate_rows(rows, ["key"]),
    "enrich_lookup": lambda rows: enrich_lookup(
        rows, rows.selectExpr("key", "-key AS value"), ["key"]
    ),
    "foreign_key_violations": lambda rows: foreign_key_violations(
        rows, rows.filter("key % 2 = 1"), ["key"]
    ),
    "load_outcomes": client_outcomes,
    "number_rows": lambda rows: number_rows(rows, ["text"], "n", within=["key"]),
}


@pytest.mark.parametrize("name", HOT_KEY_OPERATORS)
def test_hot_key_is_distributed_across_partitions(hot, name):
    assert max_partition_rows(HOT_KEY_OPERATORS[name](hot)) < ROWS / 10


def test_duplicate_counts_are_exact_and_partitions_balanced_without_aqe(
    hot, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    # Allow only one hot group so that the second largest falls back to the window function.
    monkeypatch.setattr("tidemill.operators.aggregates._MAX_HOT_GROUPS", 1)
    skewed_df = hot.selectExpr(
        "CASE WHEN key = 0 THEN NULL WHEN key < 3000 THEN 1 ELSE key END AS key"
    )
    duplicates_df = duplicate_rows(skewed_df, ["key"])
    assert row_multiset(duplicates_df) == {
        (None, ROWS // 3): ROWS // 3,
        (1, 2000): 2000,
    }
    assert max_partition_rows(duplicates_df) < ROWS / 10


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    ("key", "text"),
    [
        ("hash(text)", "text"),
        ("key % 1", "text"),
        ("nullif(key, 0)", "if(key = 0, NULL, text)"),
    ],
    ids=["no hot key", "one key with many texts", "exact copies"],
)
def test_partitioned_sum_is_exact_and_avoids_skew(hot, settings, key, text):
    settings({"spark.sql.shuffle.partitions": "1"})
    amount_expr = "if(key % 5 = 1, NULL, decimal(ascii(text)))"
    df = hot.selectExpr(f"{key} AS key", f"{text} AS text", f"{amount_expr} AS n")
    keys = ["key", "text"]
    part_dfs = []

    def capture_and_sum(part_df, group_keys):
        part_dfs.append(part_df)
        return group_sum(part_df, group_keys, "n")

    actual_df = partitioned_sum(df, keys, ["key"], capture_and_sum)
    expected_df = group_sum(df, keys, "n")
    assert (actual_df.schema, row_multiset(actual_df)) == (
        expected_df.schema,
        row_multiset(expected_df),
    )
    assert (
        max(
            max_partition_rows(part_df) for part_df in part_dfs if not part_df.isEmpty()
        )
        < ROWS / 10
    )


def test_partitioned_sum_rejects_partition_keys_outside_grouping_keys(hot):
    with pytest.raises(ValueError, match="only by keys"):
        partitioned_sum(hot, ["text"], ["key"], partial(group_sum, measure="key"))


@pytest.mark.parametrize("query", [media.extract_null_counts, media.media_extract])
def test_extract_is_not_aggregated_in_scan_stage(
    spark, delivery, data_dir, plan_of, query
):
    assert not groups_whole_rows_in_the_scan(
        plan_of(query(spark, data_dir(ad_delivery=delivery)))
    )


@pytest.mark.usefixtures("small_tasks")
def test_nulls_are_counted_once_in_skewed_campaign_week(spark, delivery, data_dir):
    skewed_df = delivery.withColumn(
        "campaign_id", F.expr("if(campaign_id < 7, NULL, campaign_id)")
    )
    counts_df = (
        media.extract_null_counts(spark, data_dir(ad_delivery=skewed_df))
        .filter("any_null")
        .drop("any_null")
    )
    assert row_multiset(counts_df) == row_multiset(
        [
            ("FY22Q1", "campaign_id", 1000, 700),
            ("FY22Q1", "campaign_target", 1000, 1000),
        ]
    )


def test_join_row_counts_are_not_aggregated_in_scan_stage(
    spark, delivery, mappings, data_dir, plan_of, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr("tidemill.plans.media.checks.materialize", materialize_spy)
    counts_df = media.check_join_row_counts(
        spark, data_dir(ad_delivery=delivery, **mappings)
    )
    fan_out_df = counts_df.filter("NOT passed").drop("passed")
    assert row_multiset(fan_out_df) == row_multiset(
        [("FY22Q1", "product_map", 1000, 2000), ("FY22Q1", "hierarchy", 1000, 1200)]
    )
    assert list(map(groups_whole_rows_in_the_scan, plans)) == [False]


@pytest.mark.parametrize(
    "step",
    [
        weekly_rows,
        lambda rows, products_df, _: find_unbranded_rows(rows, products_df.limit(0)),
    ],
    ids=["weekly totals", "unbranded rows"],
)
def test_refresh_repartitions_before_aggregating(
    spark, delivery, mappings, data_dir, plan_of, monkeypatch, step
):
    quarter_df = filter_quarter_rows(
        load_table(spark, data_dir(ad_delivery=delivery), "ad_delivery")
    )
    lookups = read_products(spark, mappings["product_map"]), read_hierarchy(
        spark, mappings["campaign_hierarchy"]
    )
    totals_df = step(quarter_df, *lookups)
    assert not groups_whole_rows_in_the_scan(plan_of(totals_df))
    # Treat every campaign week as skewed to force two-stage aggregation, which must give the same totals.
    monkeypatch.setattr("tidemill.operators.aggregates._CROWDED_BUCKET_ROWS", 1)
    assert row_multiset(step(quarter_df, *lookups)) == row_multiset(totals_df) != {}


def test_skewed_county_is_scored_across_partitions(spark, typical, hot):
    listings_df = hot.selectExpr(
        "'S' AS state_name",
        "string(key) AS county",
        "text AS bid_id",
        "2024 AS plan_year",
    )
    inputs = replace(
        ScoringInputs.from_folder(spark, typical.folder),
        listings=materialize(listings_df),
    )
    assert max_partition_rows(listing_scores(inputs)) < ROWS / 10


@pytest.mark.usefixtures("many_partitions")
def test_clustered_write_distributes_duplicates_across_files(hot, output):
    write_clustered(hot.drop("text"), output, ["key"])
    keys_per_file = read_parquet_files(output, "key")
    assert max(map(len, keys_per_file)) < ROWS / 10
    assert sum(keys_per_file, []) == sorted(sum(keys_per_file, []))


def test_scoring_avoids_join_explosion_between_groups_and_listings(spark, typical):
    num_rows = 200_000
    key_exprs = ["'H1' AS bid_id", "2024 AS plan_year"]
    benefits_df = spark.range(num_rows).selectExpr(
        *key_exprs, "'uf' AS programme", "id AS pbp_vbid_group_id", "'1' AS states_mask"
    )
    listings_df = spark.range(num_rows).selectExpr(
        *key_exprs, "'S' AS state_name", "string(id) AS county"
    )
    # Materialize the literal join keys so the optimizer cannot eliminate the join through constant folding.
    benefits_df = materialize(benefits_df)
    listings_df = materialize(listings_df)
    inputs = replace(
        ScoringInputs.from_folder(spark, typical.folder),
        benefits=with_padded_masks(benefits_df),
        listings=listings_df,
    )
    assert (
        score_positions(inputs, UF)
        .filter(F.col("pbp_vbid_group_id") == sum(range(num_rows)))
        .count()
        == num_rows
    )


def test_period_and_agency_filters_are_pushed_down(spark, typical, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan_of(media.media_extract(spark, typical.folder))
    )[1]
    assert "GreaterThanOrEqual(bda_start_week,2021-06-14)" in pushed_filters
    assert "LessThanOrEqual(bda_end_week,2021-09-12)" in pushed_filters
    assert "StringEndsWith(brand,OMD)" in pushed_filters


def test_quarter_on_quarter_report_uses_one_pruned_scan_and_one_shuffle(
    spark, typical, plan_of
):
    plan = plan_of(media.quarter_on_quarter_impressions(spark, typical.folder))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert (len(read_schema.split(",")), plan.count("Exchange")) == (6, 1)


def test_top_n_limit_is_applied_before_shuffle(spark, typical, plan_of):
    for query in (benefits.top_plans_per_county, benefits.preview_benefits):
        assert re.search(
            r"WindowGroupLimit.*Partial", plan_of(query(spark, typical.folder))
        )


def test_decoding_and_stamping_do_not_shuffle(spark, typical, plan_of):
    decoding_plan = plan_of(benefits.decode_benefit_masks(spark, typical.folder))
    stamping_plan = plan_of(
        stamp_files(load_table(spark, typical.folder, "source_files"), "Notice")
    )
    assert "Exchange" not in decoding_plan + stamping_plan
    assert (
        "Python" not in decoding_plan
        and stamping_plan.count("ArrowEvalPython")
        == stamping_plan.count("FileScan")
        == 1
    )
