"""Tests comparing sketch estimates with exact counts and evaluating models on holdout data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, csv_rows
from tidemill.plans.benefits import queries as benefits
from tidemill.plans.benefits.designs import cluster_designs
from tidemill.plans.benefits.duckdb_sql import PADDED_MASKS, PLAN_FLAGS
from tidemill.plans.benefits.imputation import impute_prevalence
from tidemill.plans.benefits.mask_reports import estimate_frequent_masks
from tidemill.plans.benefits.programmes import SSBCI, with_padded_masks
from tidemill.plans.media import queries as media
from tidemill.plans.media.duckdb_sql import (
    EXACT_CAMPAIGNS_PER_MARKET,
    IMPRESSIONS_BY_CHANNEL,
)
from tidemill.plans.media.quarters import HISTORY
from tidemill.plans.profiling.queries import approx_distinct_profile
from tidemill.sources.tables import SCHEMAS, load_table


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_profile_is_close_to_exact_counts(spark, any_data):
    expected = {}
    for table in ("ad_delivery", "enrollment_feed"):
        for column, values in any_data.sql(f"FROM {table}").to_pydict().items():
            expected[table, column] = (
                len(values) - values.count(None),
                approx_count(len(set(values) - {None})),
            )
    assert {
        row[:2]: row[2:]
        for row in approx_distinct_profile(spark, any_data.folder).collect()
    } == expected


def test_market_sketches_update_incrementally(spark, any_data, output):
    exact = any_data.rows(EXACT_CAMPAIGNS_PER_MARKET)
    media.approx_campaigns_per_market(spark, any_data.folder, output, HISTORY[:5])
    estimates = media.approx_campaigns_per_market(
        spark, any_data.folder, output, HISTORY[4:]
    ).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        row[:2]: (row[2], approx_count(row[3])) for row in exact
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, any_data):
    exact = any_data.rows(IMPRESSIONS_BY_CHANNEL)
    estimates = {
        row[:2]: row
        for row in media.approx_impression_quantiles(spark, any_data.folder).collect()
    }
    assert len(estimates) == len(exact)
    for quarter, channel, values in exact:
        row, values = estimates[quarter, channel], np.array(values)
        assert (row.value_count, row.max_impressions) == (len(values), values.max())
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert (
                (values < value).mean() - 0.002
                <= quantile
                <= (values <= value).mean() + 0.002
            )


def test_frequent_masks_are_found_with_counts_within_tolerance(spark, any_data):
    counts = Counter(any_data.rows(PADDED_MASKS))
    programme_counts = Counter(programme for programme, _ in counts.elements())
    estimates = {
        row[:2]: row
        for row in benefits.approx_frequent_masks(spark, any_data.folder).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * programme_counts[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row.programme_rows == programme_counts[row.programme]
        assert (
            abs(row.count_estimate - counts[key])
            <= 0.005 * row.programme_rows
            <= counts[key]
        )


def test_frequent_masks_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    mask_expr = "bin(CASE WHEN id % 100 = 0 THEN 0 WHEN id % 250 = 1 THEN 1 ELSE id END) AS states_mask"
    benefits_df = spark.range(400_000, numPartitions=8).selectExpr(
        "'ssbci' AS programme", mask_expr
    )
    (row,) = estimate_frequent_masks(with_padded_masks(benefits_df)).collect()
    assert (row.padded_mask, row.count_estimate) == (
        "0" * 20,
        pytest.approx(4000, abs=400),
    )


def best_kmeans_cost(points):
    """Return the lowest sum of squared errors across ten standard k-means++ runs, each run to convergence."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids, labels = [rng.choice(points)], None
        while (
            len(centroids) < 8
            and (
                squared_distances := ((points[:, None] - centroids) ** 2).sum(2).min(1)
            ).any()
        ):
            centroids.append(
                rng.choice(points, p=squared_distances / squared_distances.sum())
            )
        while not np.array_equal(
            labels, labels := ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        ):
            centroids = [points[labels == label].mean(0) for label in np.unique(labels)]
        costs.append(((points[:, None] - centroids) ** 2).sum(2).min(1).sum())
    return min(costs)


def assert_good_clusters(rows, stored_means):
    points = np.array([list(row.flags) for row in rows], dtype=float)
    labels = np.array([row.cluster_id for row in rows])
    means = {label: points[labels == label].mean(0) for label in set(labels)}
    assert set(labels) <= set(range(8))
    assert len({(row.flags, row.cluster_id) for row in rows}) == len(
        {row.flags for row in rows}
    )
    assert {row.cluster_id: pytest.approx(row.mean) for row in stored_means} == {
        k: list(v) for k, v in means.items()
    }
    distances = [
        ((point - means[label]) ** 2).sum()
        for point, label in zip(points, labels, strict=True)
    ]
    assert [row.squared_distance for row in rows] == pytest.approx(distances)
    assert not rows or sum(distances) <= 1.05 * best_kmeans_cost(points)


def test_plan_clustering_cost_is_close_to_kmeans_baseline(spark, any_data, output):
    rows = benefits.cluster_plan_benefits(spark, any_data.folder, output).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        any_data.rows(PLAN_FLAGS)
    )
    assert_good_clusters(rows, spark.read.parquet(f"{output}/cluster_means").collect())


def test_high_cardinality_clustering_is_independent_of_partitioning(frame):
    masks = np.random.default_rng(2).integers(2**20, size=3000)
    df = frame(
        SCHEMAS["plan_benefits"],
        *((str(i), "ssbci", 2024, 1, f"{mask:b}") for i, mask in enumerate(masks)),
    )
    first, second = (
        cluster_designs(with_padded_masks(df.repartition(count)), SSBCI)
        for count in (1, 5)
    )
    assert row_multiset(first.plans) == row_multiset(second.plans)
    assert_good_clusters(first.plans.collect(), first.means.collect())


def test_rare_designs_are_clustered_when_common_designs_share_one_cluster(
    spark, frame, data_dir, output
):
    rng = np.random.default_rng(3)
    common = np.repeat(np.arange(1100), 3)
    prefixes = (15, 51, 85, 240, 300, 455, 510)
    rare = np.concatenate(
        [prefix << 11 | rng.choice(2048, 1400, replace=False) for prefix in prefixes]
    )
    benefit_rows = [
        (str(i), "ssbci", 2024, 1, f"{mask:b}")
        for i, mask in enumerate([*common, *rare])
    ]
    input_dir = data_dir(plan_benefits=frame(SCHEMAS["plan_benefits"], *benefit_rows))
    rows = benefits.cluster_plan_benefits(spark, input_dir, output).collect()
    assert len({row.flags for row in rows}) > 10_000
    means = spark.read.parquet(f"{output}/cluster_means").collect()
    assert_good_clusters(rows, means)

    points = np.array([list(row.flags) for row in rows], float)
    centroids = np.array([row.mean for row in means])
    assert [row.squared_distance for row in rows] == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(2).min(1)
    )


def test_imputation_covers_every_county_and_condition(spark, any_data):
    values = defaultdict(list)
    for row in any_data.sql(
        "FROM county_prevalence WHERE state_name IS NOT NULL AND county IS NOT NULL"
    ).to_pylist():
        county = (row.pop("state_name"), row.pop("county"))
        for condition, value in row.items():
            values[*county, condition] += (
                [] if value is None or np.isnan(value) else [value]
            )
    rows = benefits.impute_county_prevalence(spark, any_data.folder).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(values.keys())
    training_conditions = {
        row.cms_data for row in rows if not row.held_out and row.observed is not None
    }
    for row in rows:
        observed = values[row[:3]]
        assert (
            row.observed is None
            if not observed
            else abs(row.observed - sum(observed) / len(observed)) < 1e-9
        )
        assert (
            0 <= row.estimate <= 100
            if row.cms_data in training_conditions
            else row.estimate is None
        )


def test_imputation_outperforms_mean_baseline_on_holdout(spark, typical, output):
    imputed_pdf = (
        benefits.impute_county_prevalence(spark, typical.folder, output)
        .toArrow()
        .to_pandas()
    )
    assert 0.15 <= imputed_pdf.held_out.mean() <= 0.25
    relative_errors = {
        condition: ((group.estimate - group.observed) ** 2).mean()
        / group.observed.var(ddof=0)
        for condition, group in imputed_pdf[imputed_pdf.held_out]
        .dropna()
        .groupby("cms_data")
    }
    assert np.mean(list(relative_errors.values())) <= 0.5
    reported = {
        row["cms_data"]: float(row["relative_error"])
        for row in csv_rows(f"{output}/held_out_errors")
    }
    assert reported == pytest.approx(relative_errors)


def test_imputation_has_no_target_or_holdout_leakage(spark, typical):
    prevalence = load_table(spark, typical.folder, "county_prevalence").withColumn(
        "unknown", F.expr("double(NULL)")
    )
    before = impute_prevalence(prevalence)
    holdout_row = before.where(
        "held_out AND cms_data = 'asthma' AND observed IS NOT NULL"
    ).first()
    is_county = (F.col("state_name") == holdout_row.state_name) & (
        F.col("county") == holdout_row.county
    )
    after = impute_prevalence(
        prevalence.withColumn(
            "asthma", F.when(is_county, 99.0).otherwise(F.col("asthma"))
        )
    )

    unaffected = ~is_county | (F.col("cms_data") == "asthma")
    assert row_multiset(after.where(unaffected).drop("observed")) == row_multiset(
        before.where(unaffected).drop("observed")
    )
    assert before.where("cms_data = 'unknown' AND estimate IS NOT NULL").isEmpty()


def test_every_campaign_gets_a_chapter_from_training_labels(spark, any_data):
    chapters = defaultdict(set)
    for campaign, chapter in any_data.rows(
        "SELECT campaign_id, chapter FROM campaign_hierarchy"
    ):
        chapters[campaign] |= {(chapter or "").strip()} - {""}
    campaigns = any_data.rows(
        "SELECT DISTINCT campaign_id FROM ad_delivery WHERE campaign_id IS NOT NULL"
    )
    known_chapters = {
        campaign: min(names) for campaign, names in chapters.items() if len(names) == 1
    }
    expected = [(campaign, known_chapters.get(campaign)) for (campaign,) in campaigns]

    rows = media.suggest_campaign_chapter(spark, any_data.folder).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(expected)
    train_labels = {row.known_chapter for row in rows if not row.held_out} - {None}
    for row in rows:
        assert row.known_chapter or row.held_out is False
        assert (
            row.suggested_chapter in train_labels and 0 <= row.confidence <= 1
            if train_labels
            else row[3:] == (None, None)
        )


def test_chapter_classifier_meets_holdout_accuracy_threshold(spark, typical, output):
    rows = media.suggest_campaign_chapter(spark, typical.folder, output).collect()
    is_correct = [
        row.suggested_chapter == row.known_chapter for row in rows if row.held_out
    ]
    assert (
        0.15
        <= len(is_correct) / sum(row.known_chapter is not None for row in rows)
        <= 0.25
    )
    assert np.mean(is_correct) >= 0.75
    assert float(
        csv_rows(f"{output}/held_out_accuracy")[0]["accuracy"]
    ) == pytest.approx(np.mean(is_correct))
    reported_ids = {
        int(row["campaign_id"]) for row in csv_rows(f"{output}/suggested_chapters")
    }
    assert reported_ids == {
        row.campaign_id for row in rows if row.known_chapter is None
    }
