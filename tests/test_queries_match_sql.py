"""Compare every query expressible in SQL with its DuckDB reference on typical, edge-case and empty datasets."""

import pytest

from tests.support import assert_tables_equal
from tidemill.plans.benefits import duckdb_sql as benefits_sql
from tidemill.plans.benefits import queries as benefits
from tidemill.plans.enrollment import duckdb_sql as enrollment_sql
from tidemill.plans.enrollment import queries as enrollment
from tidemill.plans.media import duckdb_sql as media_sql
from tidemill.plans.media import queries as media
from tidemill.plans.profiling import duckdb_sql as profiling_sql
from tidemill.plans.profiling import queries as profiling
from tidemill.streaming import duckdb_sql as streaming_sql
from tidemill.streaming import queries as streaming

REFERENCE_SQL = {
    benefits.score_ssbci: benefits_sql.SSBCI_SCORES,
    benefits.score_uf: benefits_sql.UF_SCORES,
    benefits.score_vbid: benefits_sql.VBID_SCORES,
    benefits.score_all_years: benefits_sql.YEARLY_TOTALS,
    benefits.score_by_condition: benefits_sql.CONDITION_SCORES,
    benefits.score_deduplicated_landscape: benefits_sql.DEDUPLICATED_LISTING_SCORES,
    benefits.score_input_gaps: benefits_sql.INPUT_GAPS,
    benefits.suggest_county_spellings: benefits_sql.COUNTY_SPELLINGS,
    benefits.unweighted_positions: benefits_sql.UNWEIGHTED_POSITIONS,
    benefits.vbid_shift_impact: benefits_sql.SHIFTED_AND_WRITTEN_SCORES,
    benefits.score_contributions: benefits_sql.SCORE_CONTRIBUTIONS,
    benefits.top_plans_per_county: benefits_sql.BEST_PLANS,
    benefits.county_condition_coverage: benefits_sql.CONDITION_COVERAGE,
    benefits.county_position_weights: benefits_sql.POSITION_WEIGHTS,
    benefits.decode_benefit_masks: benefits_sql.DECODED_MASKS,
    benefits.mask_frequencies: benefits_sql.RANKED_MASKS,
    benefits.mask_width_audit: benefits_sql.WIDTH_AUDIT,
    benefits.vbid_shifted_masks: benefits_sql.SHIFTED_MASKS,
    benefits.benefit_changes_by_year: benefits_sql.YEARLY_CHANGES,
    benefits.frequent_position_sets: benefits_sql.FREQUENT_ITEMSETS,
    benefits.stack_landscape_years: benefits_sql.ALL_LISTINGS,
    benefits.stage_and_retype_benefits: benefits_sql.STAGED_BENEFITS,
    benefits.plan_lookup: benefits_sql.SINGLE_PLAN_ROWS,
    benefits.preview_benefits: benefits_sql.FIRST_BENEFIT_ROWS,
    media.media_extract: media_sql.FIRST_EXTRACT,
    media.media_refresh: media_sql.PUBLISHED_ROWS,
    media.hierarchy_exceptions: media_sql.ROWS_WITHOUT_EVENT,
    media.media_refresh_backfill: media_sql.QUARTER_OUTCOMES,
    media.media_refresh_restart: media_sql.RESTART_CALLS,
    media.load_published_quarters: media_sql.LOADED_ESTIMATES,
    media.reload_late_quarters: media_sql.RELOADED_QUARTERS,
    media.check_duplicate_product_codes: media_sql.DUPLICATE_PRODUCT_CODES,
    media.check_missing_product_codes: media_sql.IMPRESSIONS_WITHOUT_PRODUCT_CODE,
    media.check_campaigns_with_many_buys: media_sql.CAMPAIGNS_WITH_MANY_BUYS,
    media.check_buys_with_many_campaigns: media_sql.BUYS_WITH_MANY_CAMPAIGNS,
    media.check_unmapped_product_codes: media_sql.UNMAPPED_IMPRESSIONS,
    media.check_join_row_counts: media_sql.JOIN_ROW_COUNTS,
    media.check_missing_brand_names: media_sql.UNBRANDED_EXTRACT_ROWS,
    media.quality_gate_summary: media_sql.GATE_SUMMARY,
    media.extract_null_counts: media_sql.EXTRACT_NULLS,
    media.refresh_reconciliation: media_sql.IMPRESSIONS_BY_FILTER_OUTCOME,
    media.null_key_losses: media_sql.NULL_KEY_LOSSES,
    media.straddling_weeks: media_sql.CROSS_QUARTER_SPANS,
    media.weekly_brand_market_impressions: media_sql.BRAND_MARKET_SERIES,
    media.quarter_on_quarter_impressions: media_sql.QUARTERLY_CHANGES,
    media.hierarchy_double_counting: media_sql.DOUBLE_COUNTED_IMPRESSIONS,
    media.market_spellings: media_sql.MARKET_SPELLINGS,
    media.replace_estimate_numbers: media_sql.ESTIMATE_TOTALS,
    media.campaign_attribute_conflicts: media_sql.ATTRIBUTE_CONFLICTS,
    media.suggest_product_codes: media_sql.SUGGESTED_CODES,
    media.campaign_buy_components: media_sql.CAMPAIGN_BUY_COMPONENTS,
    enrollment.deploy_declared_tables: enrollment_sql.DEPLOYED_TABLES,
    enrollment.load_enrollment_fact: enrollment_sql.FACT_ROWS,
    enrollment.load_enrollment_dimensions: enrollment_sql.DIMENSION_MEMBERS,
    enrollment.extend_county_dimension: enrollment_sql.COUNTIES_BY_LOAD,
    enrollment.load_client_orgs: enrollment_sql.CLIENT_OUTCOMES,
    enrollment.load_users: enrollment_sql.USER_OUTCOMES,
    enrollment.upsert_users: enrollment_sql.CURRENT_USERS,
    enrollment.upsert_terminated_plans: enrollment_sql.PLAN_STATUSES,
    enrollment.merge_enrollment_restatements: enrollment_sql.CURRENT_ENROLLMENT,
    enrollment.enrollment_type_violations: enrollment_sql.TYPE_VIOLATIONS,
    enrollment.repeated_enrollment_rows: enrollment_sql.DUPLICATE_ROWS,
    enrollment.primary_key_violations: enrollment_sql.CONFLICTING_USER_IDS,
    enrollment.foreign_key_violations: enrollment_sql.USERS_WITHOUT_CLIENT,
    enrollment.required_value_violations: enrollment_sql.MISSING_REQUIRED_VALUES,
    profiling.profile_inputs: profiling_sql.INPUT_PROFILE,
    streaming.stream_weekly_impressions: streaming_sql.WEEKLY_TOTALS,
    streaming.stream_unmapped_product_codes: streaming_sql.UNMAPPED_CODES,
    streaming.stream_campaign_buy_conflicts: streaming_sql.BUY_CONFLICTS,
    streaming.stream_late_delivery: streaming_sql.LATE_ROWS_BY_DAY,
    streaming.stream_benefit_scores: streaming_sql.MATCHED_PAIR_SCORES,
    streaming.stream_enrollment_load: streaming_sql.LOADED_ROWS_BY_DAY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, any_data, empty, query):
    expected = any_data.sql(REFERENCE_SQL[query])
    assert (
        expected.num_rows > 0 or any_data is empty
    ), "these tables give the query nothing to find"
    assert_tables_equal(query(spark, any_data.folder).toArrow(), expected)
