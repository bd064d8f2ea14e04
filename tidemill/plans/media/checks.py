"""Numbered data quality checks for the refresh. Each check can validate multiple quarters at once.

Checks 1 (valid arguments) and 10 (not already published) read no data and are implemented in the refresh itself.
The checks take ``placements`` from ``extract`` and the cleaned tables from ``mappings``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import trim
from tidemill.operators import quality
from tidemill.operators.aggregates import count_by, fill_missing_counts
from tidemill.operators.columns import rename, trim_strings, with_constants
from tidemill.operators.quality import Check, CheckResult, Severity
from tidemill.operators.reshape import union_by_name
from tidemill.plans.media.extract import EXTRACT_KEYS, sum_impressions
from tidemill.plans.media.mappings import BRAND_NAME
from tidemill.plans.media.quarters import QUARTER, Quarter, quarter_labels
from tidemill.runtime import materialize, run_concurrently
from tidemill.sources.csv_files import write_csv
from tidemill.sources.publishing import write_periods, list_periods
from tidemill.sources.storage import is_plain_name

ARGUMENTS_CHECK = 1
ROW_COUNT_CHECK = 8
UNPUBLISHED_CHECK = 10


def check_has_rows(placements: DataFrame, quarters: DataFrame) -> Check:
    """Check 2: each quarter has at least one delivery row."""
    return Check(
        2, "no_delivery", Severity.STOP, quality.check_not_empty(placements, quarters)
    )


def check_unique_product_codes(products: DataFrame) -> Check:
    """Check 3: codes are unique within each product map version. Exact duplicate rows also fail."""
    result = quality.check_unique(
        rename(products, {"product_code": "map_code"}), QUARTER, ["map_code"]
    )
    return Check(3, "duplicate_product_codes", Severity.STOP, result)


def check_product_codes_not_null(placements: DataFrame) -> Check:
    """Check 4: every delivery row has a product code."""
    group_keys = ["campaign_id", "buy"]
    result = quality.check_not_null(
        _trim_except_quarter(placements),
        QUARTER,
        "product_code",
        group_keys,
        "impressions",
        "row_count",
    )
    return Check(4, "missing_product_codes", Severity.HOLD, result)


def check_one_buy_per_campaign(placements: DataFrame) -> Check:
    """Check 5: each campaign has one buy. Buys are compared untrimmed, so whitespace differences are violations."""
    detail = _trim_except_quarter(placements).drop("row_count")
    result = quality.check_functional_dependency(
        placements, QUARTER, "campaign_id", "buy", detail, "impressions", "buy_count"
    )
    return Check(5, "campaigns_with_many_buys", Severity.HOLD, result)


def check_one_campaign_per_buy(placements: DataFrame) -> Check:
    """Check 6: each buy has one campaign. Evidence is joined on trimmed buys, so a failing padded buy has none."""
    detail = _trim_except_quarter(placements).drop("row_count")
    result = quality.check_functional_dependency(
        placements,
        QUARTER,
        "buy",
        "campaign_id",
        detail,
        "impressions",
        "campaign_count",
    )
    return Check(6, "buys_with_many_campaigns", Severity.HOLD, result)


def check_product_codes_mapped(
    placements: DataFrame, products: DataFrame, severity: Severity = Severity.WARN
) -> Check:
    """Check 7: every delivered code is in the quarter's product map. Warns by default; check 9 stops on these rows."""
    result = quality.check_mapped(
        _trim_except_quarter(placements),
        QUARTER,
        products,
        "product_code",
        ["buy"],
        "impressions",
    )
    return Check(7, "unmapped_product_codes", severity, result)


def check_product_join_row_count(placements: DataFrame, products: DataFrame) -> Check:
    """Check 8: the product map join that adds brand names does not fan out rows."""
    result = quality.check_row_count(
        _trim_except_quarter(placements),
        QUARTER,
        products,
        [QUARTER, "product_code"],
        "row_count",
    )
    return Check(ROW_COUNT_CHECK, "product_map_row_count", Severity.STOP, result)


def check_brand_names_not_null(
    placements: DataFrame, products: DataFrame, evidence: DataFrame | None = None
) -> Check:
    """Check 9: every delivery row maps to a brand name. Use ``find_unbranded_rows`` for full-row ``evidence``."""
    result = quality.check_enriched(
        _trim_except_quarter(placements),
        QUARTER,
        products,
        "product_code",
        BRAND_NAME,
        "row_count",
    )
    if evidence is not None:
        result = CheckResult(result.violations, evidence)
    return Check(9, "missing_brand_names", Severity.STOP, result)


def find_unbranded_rows(delivery: DataFrame, products: DataFrame) -> DataFrame:
    """Return full extract rows with no brand name, aggregating only the failing rows from ``filter_quarter_rows``."""
    with_join_key = delivery.withColumn("map_code", trim("product_code"))
    product_lookup = rename(products, {"product_code": "map_code"})
    unbranded = quality.check_enriched(
        with_join_key, QUARTER, product_lookup, "map_code", BRAND_NAME
    ).evidence
    extract = sum_impressions(unbranded, [QUARTER, *EXTRACT_KEYS, "reason"])
    return _trim_except_quarter(
        extract.select(QUARTER, *EXTRACT_KEYS, "impressions", "reason")
    )


def build_pre_join_checks(
    placements: DataFrame, products: DataFrame, quarters: DataFrame
) -> list[Check]:
    """Build checks 2 to 7, which determine whether a quarter can proceed to the joins."""
    return [
        check_has_rows(placements, quarters),
        check_unique_product_codes(products),
        check_product_codes_not_null(placements),
        check_one_buy_per_campaign(placements),
        check_one_campaign_per_buy(placements),
        check_product_codes_mapped(placements, products),
    ]


def join_row_counts(
    extracts: DataFrame, products: DataFrame, hierarchy: DataFrame, quarters: DataFrame
) -> DataFrame:
    """Return each quarter's extract row count before and after the product map and hierarchy joins."""
    key_counts = materialize(
        count_by(extracts, [QUARTER, "campaign_id", "product_code"])
    )
    with_campaign_id = key_counts.filter("campaign_id IS NOT NULL")
    fanout_by_lookup = {
        "product_map": quality.compute_join_fanout(
            _trim_except_quarter(key_counts),
            QUARTER,
            products,
            [QUARTER, "product_code"],
            "row_count",
        ),
        "hierarchy": quality.compute_join_fanout(
            with_campaign_id, QUARTER, hierarchy, ["campaign_id"], "row_count"
        ),
    }
    counts = union_by_name(
        with_constants(fanout, {"lookup_name": name})
        for name, fanout in fanout_by_lookup.items()
    )
    quarter_lookup_pairs = quarters.withColumn(
        "lookup_name", F.explode(F.lit(list(fanout_by_lookup)))
    )
    return fill_missing_counts(counts, quarter_lookup_pairs).withColumn(
        "passed", F.expr("rows_before = rows_after")
    )


def evidence_folder(output_dir: str, check: Check) -> str:
    """Return a check's evidence path, which holds one folder of CSV files (with headers) per failing quarter."""
    return f"{output_dir}/evidence/{check.name}"


def find_reported_quarters(
    spark: SparkSession, report_dir: str, quarters: Sequence[Quarter]
) -> set[str]:
    """Find quarters with a report from a previous run, which must be cleared if the issue has been resolved."""
    return {quarter.label for quarter in quarters}.intersection(
        list_periods(spark, report_dir)
    )


def run_check(
    check: Check,
    quarters: Sequence[Quarter],
    output_dir: str,
    map_versions: DataFrame | None = None,
) -> DataFrame:
    """Run a single check, then write and return its evidence.

    ``<output_dir>/reports/<check>`` records pass/fail for each of the ``quarters``, or for each product map version if
    ``map_versions`` is given. Stale evidence from a previous run is cleared for any that now pass.
    """
    spark = check.findings.evidence.sparkSession
    summary = quality.evaluate_quality_gate(
        [check],
        quarter_labels(spark, quarters) if map_versions is None else map_versions,
    )
    results = (check.findings.evidence, summary.drop("gate_open"))
    evidence, report = run_concurrently(
        spark, [partial(materialize, result) for result in results]
    )
    failures = report.filter(
        ~F.col("passed") & F.col(QUARTER).isin([quarter.label for quarter in quarters])
    )
    evidence_dir = evidence_folder(output_dir, check)
    existing_periods = (
        find_reported_quarters(spark, evidence_dir, quarters)
        if map_versions is None
        else list_periods(spark, evidence_dir)
    )
    periods_to_write = {
        *(row[QUARTER] for row in failures.collect()),
        *filter(is_plain_name, existing_periods),
    }
    write_tasks = [
        partial(write_periods, evidence, evidence_dir, QUARTER, periods_to_write),
        partial(write_csv, report, f"{output_dir}/reports/{check.name}"),
    ]
    run_concurrently(spark, write_tasks)
    return evidence


def _trim_except_quarter(df: DataFrame) -> DataFrame:
    return trim_strings(df, keep=[QUARTER])
