"""DuckDB reference queries for the media jobs, computed from raw delivery rows without shared pre-aggregation."""

from __future__ import annotations

from tidemill.plans.duckdb_sql import label, total, trim_sql

_TEXT_KEYS = """client_code product_code fiscal_year quarter_month campaign_name media_channel media_subchannel
    campaign_objective campaign_target estimate_description estimate_number product_code_brand_name""".split()
_KEYS = ["dma", "campaign_id", "buy", "bda_start_week", "bda_end_week", *_TEXT_KEYS]
_ATTRIBUTES = [
    "event_key",
    "event_name",
    "hispanic",
    "campaign",
    "chapter",
    "brand_chapter",
    "mt_brand",
]
_IMPRESSIONS = f"{total('impressions')} AS impressions"

IS_AGENCY_ROW = (
    "brand LIKE '%OMD' AND buy NOT LIKE '%BidManager%' AND buy NOT LIKE '%DART%'"
)
MARKET = label("dma")


def _trim_columns_sql(columns: list[str]) -> str:
    return ", ".join(f"{trim_sql(column)} AS {column}" for column in columns)


QUARTER_TABLES = f"""
WITH RECURSIVE
quarters AS (
    SELECT 'FY' || (22 + n // 4) || 'Q' || (n % 4 + 1) AS refresh_qtr,
           DATE '2021-06-14' + 91 * n::INT AS first_day, DATE '2021-09-12' + 91 * n::INT AS last_day
    FROM range(8) t(n)),
dated AS (
    SELECT refresh_qtr, d.* FROM ad_delivery d
    JOIN quarters ON bda_start_week >= first_day AND bda_end_week <= last_day),
delivered AS (SELECT * FROM dated WHERE {IS_AGENCY_ROW}),
cleaned AS (SELECT * REPLACE ({_trim_columns_sql(["dma", "buy", *_TEXT_KEYS])}) FROM delivered),
extracts AS (SELECT refresh_qtr, {", ".join(_KEYS)}, sum(impressions)::BIGINT AS impressions
             FROM delivered GROUP BY ALL),
clean_extracts AS (SELECT * REPLACE ({_trim_columns_sql(["dma", "buy", *_TEXT_KEYS])}) FROM extracts),
products AS (
    SELECT refresh_qtr AS edition, {_trim_columns_sql(["map_code", "new_bda_brand_names"])} FROM product_map
    WHERE product_map.map_code IS NOT NULL OR product_map.new_bda_brand_names IS NOT NULL),
hierarchy AS (SELECT DISTINCT campaign_id, {_trim_columns_sql(_ATTRIBUTES)} FROM campaign_hierarchy)
"""

_PRODUCT_JOIN_CONDITION = (
    "edition = refresh_qtr AND map_code IS NOT DISTINCT FROM product_code"
)

_CHECK_TABLES = f"""{QUARTER_TABLES},
repeated_codes AS (
    SELECT edition AS refresh_qtr, map_code FROM products QUALIFY count(*) OVER (PARTITION BY edition, map_code) > 1),
many_buys AS (
    SELECT refresh_qtr, campaign_id, count(DISTINCT buy) AS buy_count FROM delivered GROUP BY ALL HAVING buy_count > 1),
many_campaigns AS (
    SELECT refresh_qtr, buy, count(DISTINCT campaign_id) AS campaign_count FROM delivered
    GROUP BY ALL HAVING campaign_count > 1),
unmapped AS (SELECT * FROM cleaned ANTI JOIN products ON {_PRODUCT_JOIN_CONDITION}),
branded AS (SELECT * FROM cleaned LEFT JOIN products ON {_PRODUCT_JOIN_CONDITION}),
faults AS (
    SELECT refresh_qtr, 2 AS check_no FROM quarters ANTI JOIN delivered USING (refresh_qtr)
    UNION ALL SELECT refresh_qtr, 3 FROM repeated_codes
    UNION ALL SELECT refresh_qtr, 4 FROM delivered WHERE product_code IS NULL
    UNION ALL SELECT refresh_qtr, 5 FROM many_buys
    UNION ALL SELECT refresh_qtr, 6 FROM many_campaigns
    UNION ALL SELECT refresh_qtr, 7 FROM unmapped GROUP BY refresh_qtr, product_code
    UNION ALL SELECT refresh_qtr, 9 FROM branded WHERE new_bda_brand_names IS NULL),
weekly AS (
    SELECT {", ".join(sorted([*_KEYS, "new_bda_brand_names"]))}, {_IMPRESSIONS}, refresh_qtr
    FROM (SELECT * REPLACE ({MARKET} AS dma) FROM branded ANTI JOIN faults USING (refresh_qtr))
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in _KEYS)} GROUP BY ALL),
published AS (
    SELECT * EXCLUDE (refresh_qtr), 'DCM' AS tactic, refresh_qtr FROM weekly LEFT JOIN hierarchy USING (campaign_id)),
outcomes AS (
    SELECT refresh_qtr,
           CASE WHEN stopped_at IS NULL THEN 'success' WHEN stopped_at IN (4, 5, 6) THEN 'pending' ELSE 'failed' END
               AS status,
           stopped_at, count(tactic) AS published_rows, {total("impressions")} AS published_impressions
    FROM quarters
    LEFT JOIN (SELECT refresh_qtr, min(check_no) AS stopped_at FROM faults WHERE check_no <> 7 GROUP BY ALL)
        USING (refresh_qtr)
    LEFT JOIN published USING (refresh_qtr) GROUP BY ALL)
"""

FIRST_EXTRACT = f"{QUARTER_TABLES} SELECT * EXCLUDE (refresh_qtr) FROM extracts WHERE refresh_qtr = 'FY22Q1'"

PUBLISHED_ROWS = f"{_CHECK_TABLES} SELECT * FROM published WHERE refresh_qtr = 'FY22Q1'"

ROWS_WITHOUT_EVENT = f"""{_CHECK_TABLES}
SELECT product_code_brand_name, campaign_id, buy, {", ".join(_ATTRIBUTES)}
FROM published WHERE refresh_qtr = 'FY22Q1' AND event_key IS NULL"""

QUARTER_OUTCOMES = f"{_CHECK_TABLES} SELECT * FROM outcomes"

RESTART_CALLS = f"""{_CHECK_TABLES}
SELECT call_no,
       CASE WHEN call_no <= 2 THEN 'failed' WHEN status <> 'success' THEN status
            WHEN call_no = 3 THEN 'interrupted' WHEN call_no = 5 THEN 'failed' ELSE 'success' END AS status,
       if(call_no >= 4, published_rows, 0) AS load_rows, if(call_no >= 4, published_impressions, 0) AS load_impressions
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS call_no FROM outcomes WHERE refresh_qtr = 'FY22Q1')"""

LOADED_ESTIMATES = f"""{_CHECK_TABLES}
SELECT refresh_qtr, nullif(new_bda_brand_names, '') AS new_bda_brand_names,
       nullif(estimate_number, '') AS estimate_number, nullif(estimate_description, '') AS estimate_description,
       count(*) AS row_count, {_IMPRESSIONS}, min(bda_start_week) AS first_week
FROM published GROUP BY ALL"""

RELOADED_QUARTERS = f"""{QUARTER_TABLES}
SELECT refresh_qtr, count(*) FILTER (loaded_at >= '2022-10-01') AS late_rows, late_rows > 0 AS replaced,
       {total("if(loaded_at < '2022-10-01', impressions, 0)")} AS impressions_before,
       {total("impressions")} AS impressions_after,
       (SELECT count(*) FROM extracts e WHERE e.refresh_qtr = q.refresh_qtr) AS rows_after
FROM quarters q LEFT JOIN delivered USING (refresh_qtr) GROUP BY refresh_qtr"""

DUPLICATE_PRODUCT_CODES = f"{_CHECK_TABLES} SELECT * FROM repeated_codes"

IMPRESSIONS_WITHOUT_PRODUCT_CODE = f"""{QUARTER_TABLES}
SELECT refresh_qtr, campaign_id, buy, {_IMPRESSIONS}
FROM cleaned WHERE product_code IS NULL AND campaign_id IS NOT NULL GROUP BY ALL"""

CAMPAIGNS_WITH_MANY_BUYS = f"""{_CHECK_TABLES}
SELECT refresh_qtr, campaign_id, product_code, buy, {_IMPRESSIONS}, buy_count
FROM cleaned JOIN many_buys USING (refresh_qtr, campaign_id) WHERE product_code IS NOT NULL GROUP BY ALL"""

BUYS_WITH_MANY_CAMPAIGNS = f"""{_CHECK_TABLES}
SELECT refresh_qtr, campaign_id, product_code, buy, {_IMPRESSIONS}, campaign_count
FROM cleaned JOIN many_campaigns USING (refresh_qtr, buy)
WHERE product_code IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL"""

UNMAPPED_IMPRESSIONS = f"""{_CHECK_TABLES}
SELECT refresh_qtr, product_code, buy, {_IMPRESSIONS} FROM unmapped WHERE product_code IS NOT NULL GROUP BY ALL"""

JOIN_ROW_COUNTS = f"""{QUARTER_TABLES},
counted AS (
    SELECT refresh_qtr, 'product_map' AS lookup_name, 'before' AS side FROM extracts
    UNION ALL SELECT refresh_qtr, 'product_map', 'after'
              FROM clean_extracts LEFT JOIN (SELECT DISTINCT * FROM products) ON {_PRODUCT_JOIN_CONDITION}
    UNION ALL SELECT refresh_qtr, 'hierarchy', 'before' FROM extracts WHERE campaign_id IS NOT NULL
    UNION ALL SELECT refresh_qtr, 'hierarchy', 'after'
              FROM extracts LEFT JOIN hierarchy USING (campaign_id) WHERE campaign_id IS NOT NULL
    UNION ALL SELECT refresh_qtr, unnest(['product_map', 'hierarchy']), NULL FROM quarters)
SELECT refresh_qtr, lookup_name, count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after, rows_before = rows_after AS passed
FROM counted GROUP BY refresh_qtr, lookup_name"""

UNBRANDED_EXTRACT_ROWS = f"""{QUARTER_TABLES}
SELECT *, 'unmapped' AS reason FROM clean_extracts ANTI JOIN products ON {_PRODUCT_JOIN_CONDITION}
UNION ALL
SELECT *, 'null_name' FROM clean_extracts SEMI JOIN products ON {_PRODUCT_JOIN_CONDITION} AND new_bda_brand_names IS NULL"""

GATE_SUMMARY = f"""{_CHECK_TABLES}
SELECT *, violations = 0 AS passed,
       bool_and(violations = 0 OR severity = 'warn') OVER (PARTITION BY refresh_qtr) AS gate_open
FROM (SELECT c.*, count(f.check_no) AS violations
      FROM (SELECT refresh_qtr, unnest([2, 3, 4, 5, 6, 7]) AS check_no,
                   unnest(['stop', 'stop', 'hold', 'hold', 'hold', 'warn']) AS severity FROM quarters) c
      LEFT JOIN faults f USING (refresh_qtr, check_no) GROUP BY ALL)"""

_EXTRACT_COLUMNS = [*_KEYS, "impressions"]
EXTRACT_NULLS = f"""{QUARTER_TABLES}
SELECT refresh_qtr, column_name, extract_rows, extract_rows - filled AS null_count, null_count > 0 AS any_null
FROM (SELECT refresh_qtr, count(e.refresh_qtr) AS extract_rows, unnest({_EXTRACT_COLUMNS}) AS column_name,
             unnest([{", ".join(f"count({column})" for column in _EXTRACT_COLUMNS)}]) AS filled
      FROM quarters LEFT JOIN extracts e USING (refresh_qtr) GROUP BY refresh_qtr)"""

IMPRESSIONS_BY_FILTER_OUTCOME = f"""{QUARTER_TABLES}
SELECT refresh_qtr,
       CASE WHEN brand IS NULL OR brand NOT LIKE '%OMD' THEN 'other_brand'
            WHEN buy IS NULL OR buy LIKE '%BidManager%' OR buy LIKE '%DART%' THEN 'excluded_buy'
            WHEN map_code IS NULL THEN 'no_brand_name'
            WHEN {" OR ".join(f"{key} IS NULL" for key in _KEYS)} THEN 'null_key'
            ELSE 'kept' END AS fate,
       count(*) AS row_count, {_IMPRESSIONS}
FROM dated LEFT JOIN (SELECT DISTINCT edition, map_code FROM products WHERE new_bda_brand_names IS NOT NULL)
    ON edition = refresh_qtr AND map_code = {trim_sql("product_code")}
GROUP BY ALL"""

NULL_KEY_LOSSES = f"""{QUARTER_TABLES}
SELECT refresh_qtr, column_name, count(*) AS row_count, {_IMPRESSIONS},
       {total("if(null_count = 1, impressions, 0)")} AS recoverable_impressions
FROM (SELECT refresh_qtr, impressions, COLUMNS({_KEYS}) IS NULL,
             {" + ".join(f"({key} IS NULL)::INT" for key in _KEYS)} AS null_count
      FROM delivered SEMI JOIN (FROM products WHERE new_bda_brand_names IS NOT NULL)
          ON edition = refresh_qtr AND map_code = {trim_sql("product_code")})
UNPIVOT (is_null FOR column_name IN ({", ".join(_KEYS)}))
WHERE is_null GROUP BY ALL"""

CROSS_QUARTER_SPANS = f"""{QUARTER_TABLES}
SELECT bda_start_week, bda_end_week, count(*) AS row_count, {_IMPRESSIONS}
FROM ad_delivery ANTI JOIN dated USING (bda_start_week, bda_end_week)
WHERE {IS_AGENCY_ROW} AND bda_end_week >= '2021-06-14' AND bda_start_week <= (SELECT max(last_day) FROM quarters)
GROUP BY ALL"""

BRAND_MARKET_SERIES = f"""{QUARTER_TABLES}
SELECT refresh_qtr, bda_start_week, new_bda_brand_names, {MARKET} AS market, {_IMPRESSIONS},
       count(DISTINCT campaign_id) AS campaign_count
FROM cleaned
LEFT JOIN (SELECT edition, map_code, min(new_bda_brand_names) AS new_bda_brand_names FROM products GROUP BY ALL)
    ON edition = refresh_qtr AND map_code = product_code
GROUP BY ALL"""

QUARTERLY_CHANGES = f"""{QUARTER_TABLES},
padded AS (
    SELECT product_code, refresh_qtr, impressions FROM cleaned
    UNION ALL
    SELECT product_code, unnest((SELECT list(refresh_qtr) FROM quarters)), 0
    FROM (SELECT DISTINCT product_code FROM cleaned))
SELECT *, (impressions - previous_impressions) / nullif(previous_impressions, 0) AS relative_change
FROM (SELECT *, lag(impressions) OVER (PARTITION BY product_code ORDER BY refresh_qtr) AS previous_impressions
      FROM (SELECT product_code, refresh_qtr, {_IMPRESSIONS} FROM padded GROUP BY ALL))"""

DOUBLE_COUNTED_IMPRESSIONS = f"""{QUARTER_TABLES}
SELECT *, impressions * (hierarchy_rows - 1) AS extra_impressions
FROM (SELECT refresh_qtr, campaign_id, hierarchy_rows, {_IMPRESSIONS}
      FROM delivered
      JOIN (SELECT campaign_id, count(*) AS hierarchy_rows FROM hierarchy GROUP BY ALL) USING (campaign_id)
      WHERE hierarchy_rows > 1 GROUP BY ALL)"""

MARKET_SPELLINGS = f"""
SELECT *, count(*) OVER (PARTITION BY market) AS spelling_count
FROM (SELECT dma, {MARKET} AS market, count(*) AS row_count, {_IMPRESSIONS} FROM ad_delivery GROUP BY ALL)"""

ESTIMATE_TOTALS = f"""
SELECT client_code, if(number = 'JAS', '999', number) AS estimate_number, count(*) AS row_count,
       count(*) FILTER (number = 'JAS') AS replaced_rows, {_IMPRESSIONS}
FROM (SELECT client_code, {trim_sql("estimate_number")} AS number, impressions FROM ad_delivery) GROUP BY ALL"""

ATTRIBUTE_CONFLICTS = f"""
SELECT campaign_id, attribute_name, count(DISTINCT cell) AS value_count,
       count(DISTINCT {trim_sql("cell")}) AS trimmed_count
FROM ad_delivery UNPIVOT (cell FOR attribute_name IN (
    buy, campaign_name, campaign_objective, campaign_target, client_code, estimate_number, product_code))
WHERE campaign_id IS NOT NULL GROUP BY ALL HAVING value_count > 1"""

SUGGESTED_CODES = f"""{QUARTER_TABLES},
coded AS (SELECT refresh_qtr, campaign_id, product_code, count(*) AS row_count, {_IMPRESSIONS}
          FROM cleaned GROUP BY ALL),
sound AS (SELECT * FROM coded SEMI JOIN products ON edition = refresh_qtr AND map_code = product_code)
SELECT * EXCLUDE (by_case, by_campaign), coalesce(by_case, by_campaign) AS suggested_code,
       CASE WHEN by_case IS NOT NULL THEN 'letter_case' WHEN by_campaign IS NOT NULL THEN 'same_campaign' END AS basis
FROM (SELECT *,
             (SELECT min(map_code) FROM products
              WHERE edition = c.refresh_qtr AND upper(map_code) = upper(c.product_code)) AS by_case,
             (SELECT first(s.product_code ORDER BY s.row_count DESC, s.product_code) FROM sound s
              WHERE s.refresh_qtr = c.refresh_qtr AND s.campaign_id = c.campaign_id) AS by_campaign
      FROM (FROM coded EXCEPT FROM sound) c)"""

CAMPAIGN_BUY_COMPONENTS = f"""{QUARTER_TABLES},
pairs AS (SELECT DISTINCT refresh_qtr, campaign_id, buy FROM delivered WHERE campaign_id IS NOT NULL),
reached AS (
    SELECT refresh_qtr, campaign_id, campaign_id AS origin FROM pairs
    UNION
    SELECT r.refresh_qtr, b.campaign_id, origin
    FROM reached r JOIN pairs a USING (refresh_qtr, campaign_id)
    JOIN pairs b ON b.refresh_qtr = a.refresh_qtr AND b.buy = a.buy AND b.campaign_id > origin),
members AS (SELECT refresh_qtr, campaign_id, min(origin) AS component_id FROM reached GROUP BY ALL)
SELECT * FROM members
JOIN (SELECT refresh_qtr, component_id, count(DISTINCT campaign_id) AS campaign_count, count(DISTINCT buy) AS buy_count
      FROM members JOIN pairs USING (refresh_qtr, campaign_id) GROUP BY ALL) USING (refresh_qtr, component_id)
WHERE campaign_count > 1 OR buy_count > 1"""

EXACT_CAMPAIGNS_PER_MARKET = f"""{QUARTER_TABLES}
SELECT {MARKET} AS market, coalesce(refresh_qtr, 'ALL') AS period, count(*) AS row_count,
       count(DISTINCT campaign_id) AS campaign_count
FROM delivered WHERE dma IS NOT NULL AND campaign_id IS NOT NULL GROUP BY market, ROLLUP (refresh_qtr)"""

IMPRESSIONS_BY_CHANNEL = f"""{QUARTER_TABLES}
SELECT refresh_qtr, media_channel, list(impressions) AS impressions
FROM delivered WHERE impressions IS NOT NULL GROUP BY ALL"""
