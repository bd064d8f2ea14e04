"""DuckDB reference queries over the full tables, giving each stream's expected result once all rows have arrived."""

from __future__ import annotations

from tidemill.plans.benefits.duckdb_sql import SCORING_TABLES
from tidemill.plans.duckdb_sql import total
from tidemill.plans.enrollment.duckdb_sql import TYPED_FEED
from tidemill.plans.media.duckdb_sql import IS_AGENCY_ROW, MARKET, QUARTER_TABLES

WEEKLY_TOTALS = f"""
SELECT bda_start_week, campaign_id, {MARKET} AS market, count(*) AS row_count, {total("impressions")} AS impressions
FROM ad_delivery WHERE bda_start_week IS NOT NULL AND {IS_AGENCY_ROW} GROUP BY ALL"""

UNMAPPED_CODES = f"""{QUARTER_TABLES}
SELECT refresh_qtr, product_code, count(*) AS row_count, {total("impressions")} AS impressions,
       min(loaded_at) AS first_loaded_at
FROM cleaned ANTI JOIN products ON edition = refresh_qtr AND map_code = product_code GROUP BY ALL"""

BUY_CONFLICTS = f"""{QUARTER_TABLES}
SELECT refresh_qtr, campaign_id, count(*) AS buy_count, list(buy ORDER BY seen, buy)[1] AS first_buy,
       list(buy ORDER BY seen, buy)[2] AS second_buy, list(seen ORDER BY seen)[2] AS conflict_at
FROM (SELECT refresh_qtr, campaign_id, buy, min(loaded_at) AS seen FROM delivered
      WHERE campaign_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING buy_count > 1"""

LATE_ROWS_BY_DAY = f"""
SELECT load_day, count(*) AS row_count, count(*) FILTER (delay > 7) AS late_rows,
       {total("if(delay > 7, impressions, 0)")} AS late_impressions, max(delay)::INT AS max_delay_days
FROM (SELECT loaded_at::DATE AS load_day, load_day - bda_end_week AS delay, impressions FROM ad_delivery)
GROUP BY ALL"""

MATCHED_PAIR_SCORES = f"""{SCORING_TABLES}
SELECT * REPLACE (coalesce(score, 0) AS score)
FROM (SELECT programme, state_name, county, bid_id, count(*) AS pair_count
      FROM pairs WHERE plan_year = 2024 GROUP BY ALL)
LEFT JOIN (SELECT programme, state_name, county, bid_id, sum(worth) AS score
           FROM hits WHERE plan_year = 2024 GROUP BY ALL) USING (programme, state_name, county, bid_id)"""

LOADED_ROWS_BY_DAY = f"""{TYPED_FEED}
SELECT loaded_at::DATE AS load_day, count(*) FILTER (fits) AS loaded_rows,
       count(*) FILTER (NOT fits) AS quarantined_rows, coalesce(sum(enrollments) FILTER (fits), 0) AS enrollments
FROM typed GROUP BY ALL"""
