"""Entry points for the media jobs, which run against the tables in a data directory.

Jobs that persist results write to ``output``, which defaults to a new directory in the cluster's shared storage. A
standalone check writes its ``evidence`` there for each failing quarter, and all check results under ``reports``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import total
from tidemill.operators.aggregates import distinct_values
from tidemill.operators.filters import filter_null_rows
from tidemill.operators.merge import loaded_before
from tidemill.operators.quality import Check, evaluate_quality_gate
from tidemill.operators.reshape import union_by_name
from tidemill.plans.media import (
    audits,
    chapters,
    checks,
    reports,
    sketches,
    warehouse,
    weekly,
)
from tidemill.plans.media.drill import simulate_restart
from tidemill.plans.media.extract import (
    placements,
    build_extract,
    filter_quarter_rows,
    build_quarterly_extracts,
)
from tidemill.plans.media.mappings import BRAND_NAME, read_hierarchy, read_products
from tidemill.plans.media.quarters import (
    FIRST_QUARTER,
    HISTORY,
    QUARTER,
    Quarter,
    quarter_labels,
)
from tidemill.plans.media.refresh import MediaRefresh, MediaSources
from tidemill.runtime import (
    materialize,
    run_concurrently,
    create_literal_df,
    new_work_dir,
)
from tidemill.sources.csv_files import write_csv
from tidemill.sources.parquet_files import replace_partitions
from tidemill.sources.tables import load_table, get_table_path

type Quarters = Sequence[Quarter]


def media_extract(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FIRST_QUARTER.first_day,
    end_date: date | str = FIRST_QUARTER.last_day,
) -> DataFrame:
    """Extract the agency's raw impressions for one period from the delivery fact table.

    Returns one row per combination of the 17 key columns, which are not cleaned or validated. Only weeks fully within
    the period are included.
    """
    return build_extract(
        spark, get_table_path(data_dir, "ad_delivery"), start_date, end_date
    )


def media_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarter: Quarter = FIRST_QUARTER,
) -> DataFrame:
    """Validate one quarter's delivery data and, if it passes, publish its cleaned weekly impressions.

    Returns the published rows, or an empty DataFrame if a check blocks the run or the quarter is already published.
    Use ``MediaRefresh`` to get the reason, and see its module docstring for the output layout.
    """
    return _refresh(spark, data_dir, output).rows_of(quarter)


def hierarchy_exceptions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarter: Quarter = FIRST_QUARTER,
) -> DataFrame:
    """Report the campaigns in a quarter that the hierarchy maintainers still need to map to an event.

    Returns one row per refreshed row with no event key, and also writes them to ``exceptions``. Runs the refresh in
    dry-run mode, so nothing is published.
    """
    return weekly.exceptions(
        _refresh(spark, data_dir, output, dry_run=True).rows_of(quarter)
    )


def media_refresh_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Refresh multiple quarters in one run; each passes or fails independently.

    Returns one row per quarter with its ``status``, the blocking check (``stopped_at``) and the published totals.
    """
    rows = [
        (
            result.refresh_qtr,
            result.status.value,
            result.stopped_at,
            result.published_rows,
            result.published_impressions,
        )
        for result in _refresh(spark, data_dir, output).backfill(quarters)
    ]
    schema = f"{QUARTER} string, status string, stopped_at int, published_rows bigint, published_impressions bigint"
    return create_literal_df(spark, rows, schema)


def published_null_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Count the null attributes in the rows that would be published, using a dry run of the backfill.

    Returns one row per passing quarter and published column, with the rows, impressions and campaigns affected.
    """
    outcomes = _refresh(spark, data_dir, output, dry_run=True).backfill(quarters)
    passed = {
        quarter: result.rows
        for quarter, result in zip(quarters, outcomes, strict=True)
        if result.rows is not None
    }
    published_df = union_by_name(
        [create_literal_df(spark, [], weekly.PUBLISHED_SCHEMA), *passed.values()]
    )
    return weekly.build_null_report(published_df, quarter_labels(spark, list(passed)))


def media_refresh_restart(
    spark: SparkSession, data_dir: str, quarter: Quarter = FIRST_QUARTER
) -> DataFrame:
    """Simulate invalid, aborted and repeated refreshes to verify that each quarter is published exactly once.

    Returns one row per call with its status and the resulting contents of the load location.
    """
    return simulate_restart(spark, MediaSources.from_folder(data_dir), quarter)


def load_published_quarters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Backfill the quarters and load the published files into the warehouse.

    Each quarter is loaded once into the typed ``impressions`` table. Returns that table's totals by quarter, brand and
    estimate.
    """
    refresh = _refresh(spark, data_dir, output)
    refresh.backfill(quarters)
    table = warehouse.open_impressions_table(spark, f"{refresh.output}/impressions")
    warehouse.load_published(refresh.publisher, table)
    by_estimate = table.read().groupBy(
        QUARTER, BRAND_NAME, "estimate_number", "estimate_description"
    )
    return by_estimate.agg(
        F.count("*").alias("row_count"),
        total("impressions").alias("impressions"),
        F.min("bda_start_week").alias("first_week"),
    )


def reload_late_quarters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
    since: datetime = datetime(2022, 10, 1),
) -> DataFrame:
    """Incrementally update the stored extracts with late-arriving delivery data.

    A new ``extracts`` table is first seeded with the data loaded before ``since``. Returns one row per quarter with its
    ``late_rows`` and its impressions before and after the reload.
    """
    delivery = _load_delivery(spark, data_dir)
    table = warehouse.open_extracts_table(
        spark, f"{output or new_work_dir(spark, 'extracts')}/extracts"
    )
    if table.is_new():
        warehouse.store_extracts(delivery.filter(loaded_before(since)), quarters, table)
    return warehouse.backfill_late_quarters(delivery, quarters, table, since)


def check_duplicate_product_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check 3: find duplicate codes in the product map.

    Returns one row per occurrence of a trimmed code that is duplicated within a quarter's product map.
    """
    product_map = load_table(spark, data_dir, "product_map")
    check = checks.check_unique_product_codes(read_products(spark, product_map))
    map_quarters = distinct_values(product_map, QUARTER)
    return checks.run_check(
        check, HISTORY, output or new_work_dir(spark, check.name), map_quarters
    )


def check_missing_product_codes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Check 4: find campaigns with impressions that have no product code.

    Returns one row per quarter, campaign and trimmed buy. Rows with a null campaign fail the check but are not listed.
    """
    missing_code_df = materialize(
        placements(filter_null_rows(_rows(spark, data_dir, quarters), "product_code"))
    )
    return _run_check(
        spark, checks.check_product_codes_not_null(missing_code_df), quarters, output
    )


def check_campaigns_with_many_buys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Check 5: report delivery for campaigns with multiple buys in a quarter.

    Returns one row per quarter, campaign, product code and trimmed buy, with the campaign's ``buy_count``.
    """
    return _run_check(
        spark,
        checks.check_one_buy_per_campaign(_load_placements(spark, data_dir, quarters)),
        quarters,
        output,
    )


def check_buys_with_many_campaigns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Check 6: report delivery for buys shared by multiple campaigns in a quarter.

    Returns one row per quarter, campaign, product code and trimmed buy, with the buy's ``campaign_count``.
    """
    return _run_check(
        spark,
        checks.check_one_campaign_per_buy(_load_placements(spark, data_dir, quarters)),
        quarters,
        output,
    )


def check_unmapped_product_codes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Check 7: find codes that are missing from each quarter's product map.

    Returns one row per quarter, trimmed code and buy, with the affected impressions.
    """
    check = checks.check_product_codes_mapped(
        _load_placements(spark, data_dir, quarters),
        _load_products(spark, data_dir, quarters),
    )
    return _run_check(spark, check, quarters, output)


def check_join_row_counts(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Check 8: detect whether joining to either lookup table would fan out a quarter's rows.

    Returns one row per quarter and ``lookup_name``, with the extract's ``rows_before`` and ``rows_after`` the join.
    """
    return checks.join_row_counts(
        build_quarterly_extracts(_rows(spark, data_dir, quarters)),
        _load_products(spark, data_dir, quarters),
        _load_hierarchy(spark, data_dir),
        quarter_labels(spark, quarters),
    )


def check_missing_brand_names(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Check 9: return the full extract rows that would be published without a brand name.

    The ``reason`` is ``unmapped`` if the code is not in the product map, or ``null_name`` if its brand name is null.
    """
    products = _load_products(spark, data_dir, quarters)
    unbranded_df = materialize(
        checks.find_unbranded_rows(_rows(spark, data_dir, quarters), products)
    )
    return _run_check(
        spark,
        checks.check_brand_names_not_null(
            placements(unbranded_df), products, unbranded_df
        ),
        quarters,
        output,
    )


def quality_gate_summary(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Summarize which quarters are ready to refresh, without writing any reports.

    Returns one row per quarter and check (2 to 7) with its ``violations``. ``gate_open`` is true if the quarter has no
    failures other than warnings.
    """
    labels = quarter_labels(spark, quarters)
    gate_checks = checks.build_pre_join_checks(
        _load_placements(spark, data_dir, quarters),
        _load_products(spark, data_dir, quarters),
        labels,
    )
    return evaluate_quality_gate(gate_checks, labels).drop("check_name")


def extract_null_counts(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Count the nulls in each column of each quarter's extract.

    Returns one row per quarter and column, including quarters with no delivery data.
    """
    return reports.count_extract_nulls(
        build_quarterly_extracts(_rows(spark, data_dir, quarters)),
        quarter_labels(spark, quarters),
    )


def refresh_reconciliation(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Reconcile each quarter's raw impressions with those retained by a refresh.

    Returns one row per quarter and ``fate``: ``other_brand``, ``excluded_buy``, ``no_brand_name``, ``null_key`` or
    ``kept``. These categories sum to the raw total.
    """
    return reports.reconcile_delivery(
        _load_delivery(spark, data_dir),
        _load_products(spark, data_dir, quarters),
        quarters,
    )


def null_key_losses(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Report the impressions dropped due to nulls in each key column, and how many fixing that column would recover.

    Returns one row per quarter and key column, covering the rows classified ``null_key`` by ``refresh_reconciliation``.
    """
    return reports.summarize_null_key_losses(
        _rows(spark, data_dir, quarters), _load_products(spark, data_dir, quarters)
    )


def straddling_weeks(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Sum the impressions that are never published because their date range crosses a quarter boundary.

    Returns one row per pair of start and end dates.
    """
    return reports.summarize_cross_quarter_spans(
        _load_delivery(spark, data_dir), quarters
    )


def weekly_brand_market_impressions(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Build a complete weekly time series of impressions by brand and market for modeling.

    Returns one row per quarter, week, brand and normalized market, with its ``campaign_count``. Unknown brands and
    markets are grouped under null, so the series sums to the agency's total delivery.
    """
    return reports.aggregate_weekly_brand_market(
        _rows(spark, data_dir, quarters), _load_products(spark, data_dir, quarters)
    )


def quarter_on_quarter_impressions(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Compute each product's quarter-over-quarter change in impressions to surface spikes and drop-offs.

    Returns one row per product and quarter, zero-filled. ``relative_change`` is null if the prior value is 0 or absent.
    """
    return reports.compute_quarterly_changes(_rows(spark, data_dir, quarters), quarters)


def hierarchy_double_counting(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Report the impressions that are published more than once due to fan-out in the hierarchy join.

    Returns one row per quarter and campaign that has multiple distinct hierarchy rows, with its ``extra_impressions``.
    """
    return reports.find_double_counted_campaigns(
        _rows(spark, data_dir, quarters), _load_hierarchy(spark, data_dir)
    )


def market_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that the refresh normalizes to the same market.

    Returns one row per spelling across all delivery data, with its normalized ``market`` and that market's variant count.
    """
    return audits.list_market_spellings(_load_delivery(spark, data_dir))


def replace_estimate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery by warehouse estimate number, replacing the JAS placeholder with 999.

    Returns one row per client and trimmed estimate number. ``replaced_rows`` counts the rows that had the placeholder.
    """
    return audits.estimate_totals(_load_delivery(spark, data_dir))


def campaign_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with conflicting values for attributes such as name, buy, client or product.

    Returns one row per campaign and conflicting attribute, across all delivery data.
    """
    return audits.find_attribute_conflicts(_load_delivery(spark, data_dir))


def suggest_product_codes(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Suggest corrections for missing or unmapped product codes that block a quarter from being published.

    Returns one row per quarter, campaign and invalid code, with the ``suggested_code`` and its ``basis`` if available.
    """
    return audits.suggest_code_corrections(
        placements(_rows(spark, data_dir, quarters)),
        _load_products(spark, data_dir, quarters),
    )


def campaign_buy_components(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Find connected components of campaigns that share buys and must therefore be corrected together.

    Returns one row per quarter and campaign that is not one-to-one with a buy. ``component_id`` is the minimum campaign
    ID in the component.
    """
    return audits.find_campaign_buy_components(_rows(spark, data_dir, quarters))


def approx_campaigns_per_market(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Quarters = HISTORY,
) -> DataFrame:
    """Estimate the number of distinct campaigns per market without rescanning earlier quarters.

    Writes the sketches for ``quarters`` to their partitions of ``market_sketches``. Returns one row per market and
    stored quarter, plus an ``ALL`` rollup per market. Estimates are typically within 1%.
    """
    path = f"{output or new_work_dir(spark, 'market_sketches')}/market_sketches"
    new_sketches = sketches.build_market_sketches(_rows(spark, data_dir, quarters))
    stored_sketches = replace_partitions(
        new_sketches, path, QUARTER, [quarter.label for quarter in quarters]
    )
    return sketches.estimate_campaigns_per_market(stored_sketches)


def approx_impression_quantiles(
    spark: SparkSession, data_dir: str, quarters: Quarters = HISTORY
) -> DataFrame:
    """Profile the impressions per delivery row to help detect data loaded in the wrong unit.

    Returns one row per quarter and channel, with approximate ``p50``, ``p90`` and ``p99`` and the exact maximum.
    """
    return sketches.estimate_impression_quantiles(_rows(spark, data_dir, quarters))


def suggest_campaign_chapter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a chapter (business line) for unclassified campaigns.

    Returns one row per delivered campaign. Writes the predictions to ``suggested_chapters`` and the model's holdout
    accuracy to ``held_out_accuracy``.
    """
    output = output or new_work_dir(spark, "chapters")
    suggestions = materialize(
        chapters.suggest_chapters(
            _load_delivery(spark, data_dir), _load_hierarchy(spark, data_dir)
        )
    )
    output_dfs = {
        "held_out_accuracy": chapters.compute_holdout_accuracy(suggestions),
        "suggested_chapters": filter_null_rows(suggestions, "known_chapter").drop(
            "known_chapter", "held_out"
        ),
    }
    run_concurrently(
        spark,
        [partial(write_csv, df, f"{output}/{name}") for name, df in output_dfs.items()],
    )
    return suggestions


def _load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ad_delivery")


def _rows(spark: SparkSession, data_dir: str, quarters: Quarters) -> DataFrame:
    return filter_quarter_rows(_load_delivery(spark, data_dir), quarters)


def _load_placements(
    spark: SparkSession, data_dir: str, quarters: Quarters
) -> DataFrame:
    return materialize(placements(_rows(spark, data_dir, quarters)))


def _load_products(spark: SparkSession, data_dir: str, quarters: Quarters) -> DataFrame:
    return read_products(spark, get_table_path(data_dir, "product_map"), quarters)


def _load_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_hierarchy(spark, get_table_path(data_dir, "campaign_hierarchy"))


def _run_check(
    spark: SparkSession, check: Check, quarters: Quarters, output: str | None
) -> DataFrame:
    return checks.run_check(check, quarters, output or new_work_dir(spark, check.name))


def _refresh(
    spark: SparkSession, data_dir: str, output: str | None, dry_run: bool = False
) -> MediaRefresh:
    return MediaRefresh(
        spark,
        MediaSources.from_folder(data_dir),
        output or new_work_dir(spark, "refresh"),
        dry_run,
    )
