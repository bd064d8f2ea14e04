"""DuckDB reference queries for the benefit jobs.

These queries expand every listing, benefit row, position and condition into a separate row. This is too slow for
production data, but keeps them independent of the optimizations in the Spark jobs under test.
"""

from __future__ import annotations

from tidemill.plans.duckdb_sql import label, trim_sql

SCORING_TABLES = rf"""
WITH RECURSIVE
programmes(programme, width) AS (VALUES ('ssbci', 20), ('uf', 14), ('vbid', 11)),
positions AS (SELECT programme, unnest(range(1, width + 1))::INT AS position_no FROM programmes),
written AS (
    SELECT *, nullif(regexp_extract({trim_sql("states_mask")}, '^([0-9]+)(\.[0-9]*)?$', 1), '') AS written_mask
    FROM plan_benefits JOIN programmes USING (programme)),
significant AS (SELECT *, coalesce(nullif(ltrim(written_mask, '0'), ''), '0') AS digits FROM written),
benefits AS (
    SELECT *, CASE WHEN programme <> 'vbid' THEN repeat('0', width - length(digits)) || digits
                   WHEN length(digits) = 11 THEN digits
                   ELSE repeat('0', 10 - length(digits)) || digits || '0' END AS padded_mask
    FROM significant),
flags AS (SELECT * FROM benefits JOIN positions USING (programme) WHERE padded_mask[position_no] = '1'),
listings AS (
    SELECT state_name, county, key_segment1 AS bid_id, coalesce(plan_year, 2024) AS plan_year FROM plan_landscape),
shown AS (
    SELECT coalesce(state_name, '0') AS state_name, coalesce(county, '0') AS county, coalesce(bid_id, '0') AS bid_id,
           plan_year, bid_id AS filed_id,
           row_number() OVER (PARTITION BY l.state_name, l.county, l.bid_id, l.plan_year) = 1 AS is_first_copy
    FROM listings l),
links AS (
    SELECT p.programme, p.position_no, c.cms_data
    FROM positions p
    JOIN mapping_sheets s ON s.sheet = p.programme AND s.pos_add_ben = 'pos_' || p.position_no
    JOIN mapping_sheets c ON c.sheet = 'main data' AND c.idx IS NOT DISTINCT FROM s.idx
    WHERE c.cms_data IS NOT NULL),
conditions AS (
    SELECT column_name AS cms_data FROM (DESCRIBE county_prevalence) WHERE column_name NOT IN ('state_name', 'county')),
prevalence AS (
    SELECT state_name, county, cms_data, CASE WHEN NOT isnan(cell) THEN cell END AS prevalence
    FROM county_prevalence UNPIVOT INCLUDE NULLS (cell FOR cms_data IN (COLUMNS(* EXCLUDE (state_name, county))))),
pairs AS (
    SELECT l.*, b.programme, b.pbp_vbid_group_id, b.padded_mask
    FROM shown l JOIN benefits b ON b.bid_id IS NOT DISTINCT FROM l.filed_id AND b.plan_year = l.plan_year),
hits AS (
    SELECT * REPLACE (coalesce(worth, 0) AS worth)
    FROM pairs JOIN links USING (programme)
    LEFT JOIN (SELECT state_name, county, cms_data, sum(prevalence) AS worth FROM prevalence GROUP BY ALL)
        USING (state_name, county, cms_data)
    WHERE padded_mask[position_no] = '1'),
scored AS (
    SELECT * FROM (SELECT DISTINCT state_name, county, bid_id, plan_year FROM shown)
    LEFT JOIN hits USING (state_name, county, bid_id, plan_year))
"""


def _sum_score_sql(predicate: str) -> str:
    return f"coalesce(sum(worth) FILTER ({predicate}), 0)"


def _position_scores_sql(programme: str, width: int) -> str:
    programme_filter = f"programme = '{programme}'"
    position_exprs = ", ".join(
        f"{_sum_score_sql(f'{programme_filter} AND position_no = {i}')} AS pos_{i}"
        for i in range(1, width + 1)
    )
    return f"""{SCORING_TABLES},
    group_ids AS (
        SELECT state_name, county, bid_id, plan_year, sum(pbp_vbid_group_id) AS id_sum
        FROM (SELECT DISTINCT * EXCLUDE (filed_id, is_first_copy) FROM pairs WHERE {programme_filter}) GROUP BY ALL)
    SELECT state_name, county, bid_id, plan_year, coalesce(id_sum, 0)::BIGINT AS pbp_vbid_group_id, {position_exprs},
           {_sum_score_sql(programme_filter)} AS no_of_chronic_states_{programme}
    FROM scored LEFT JOIN group_ids USING (state_name, county, bid_id, plan_year)
    WHERE plan_year = 2024 GROUP BY ALL"""


SSBCI_SCORES = _position_scores_sql("ssbci", 20)
UF_SCORES = _position_scores_sql("uf", 14)
VBID_SCORES = _position_scores_sql("vbid", 11)

YEARLY_TOTALS = f"""{SCORING_TABLES}
SELECT state_name, county, bid_id, plan_year,
       {_sum_score_sql("programme = 'ssbci'")} AS no_of_chronic_states_ssbci,
       {_sum_score_sql("programme = 'uf'")} AS no_of_chronic_states_uf,
       {_sum_score_sql("programme = 'vbid'")} AS no_of_chronic_states_vbid
FROM scored GROUP BY ALL"""

TOTALS_OF_FILED_PLANS = f"""
FROM ({YEARLY_TOTALS})
SEMI JOIN (SELECT coalesce(bid_id, '0') AS bid_id, plan_year FROM plan_benefits) USING (bid_id, plan_year)"""

CONDITION_SCORES = f"""{SCORING_TABLES}
SELECT programme, bid_id, cms_data, count(*) AS hit_count, sum(worth) AS score
FROM hits WHERE plan_year = 2024 GROUP BY ALL"""

DEDUPLICATED_LISTING_SCORES = f"""{SCORING_TABLES}
SELECT state_name, county, bid_id, listing_count,
       {_sum_score_sql("programme = 'uf'")} AS score_as_listed, {_sum_score_sql("programme = 'uf' AND is_first_copy")} AS score_once
FROM scored JOIN (SELECT state_name, county, bid_id, plan_year, count(*) AS listing_count FROM shown GROUP BY ALL)
    USING (state_name, county, bid_id, plan_year)
WHERE plan_year = 2024 GROUP BY ALL"""

INPUT_GAPS = f"""{SCORING_TABLES},
sold AS (SELECT * FROM listings WHERE plan_year = 2024),
filed AS (SELECT * FROM plan_benefits WHERE plan_year = 2024)
SELECT 'plan_without_benefits' AS gap, bid_id, NULL::VARCHAR AS state_name, NULL::VARCHAR AS county,
       count(*) AS row_count
FROM sold s ANTI JOIN filed f ON f.bid_id IS NOT DISTINCT FROM s.bid_id GROUP BY bid_id
UNION ALL
SELECT 'benefits_without_plan', bid_id, NULL, NULL, count(*)
FROM filed f ANTI JOIN sold s ON f.bid_id IS NOT DISTINCT FROM s.bid_id GROUP BY bid_id
UNION ALL
SELECT 'county_without_prevalence', NULL, state_name, county, count(*)
FROM sold ANTI JOIN county_prevalence USING (state_name, county) GROUP BY state_name, county"""

_NORMALIZED_COUNTY_KEY = (
    f"({label('state_name')}, regexp_replace({label('county')}, ' COUNTY$', ''))"
)
COUNTY_SPELLINGS = f"""{SCORING_TABLES}
SELECT state_name, county, listing_count, suggested_state, suggested_county, count(*) OVER fitting AS candidates
FROM (SELECT state_name, county, count(*) AS listing_count, {_NORMALIZED_COUNTY_KEY} AS loose
      FROM listings ANTI JOIN county_prevalence USING (state_name, county) WHERE plan_year = 2024 GROUP BY ALL)
JOIN (SELECT DISTINCT state_name AS suggested_state, county AS suggested_county, {_NORMALIZED_COUNTY_KEY} AS loose
      FROM county_prevalence WHERE state_name IS NOT NULL AND county IS NOT NULL) USING (loose)
WINDOW fitting AS (PARTITION BY state_name, county)
QUALIFY row_number() OVER (fitting ORDER BY suggested_state, suggested_county) = 1"""

UNWEIGHTED_POSITIONS = f"""{SCORING_TABLES}
SELECT programme, position_no, count(DISTINCT [bid_id]) AS plan_count, count(*) AS benefit_rows
FROM flags ANTI JOIN (FROM links JOIN conditions USING (cms_data)) USING (programme, position_no)
WHERE plan_year = 2024 GROUP BY ALL"""

SHIFTED_AND_WRITTEN_SCORES = f"""{SCORING_TABLES},
filed AS (
    SELECT bid_id AS filed_id, plan_year, programme, padded_mask,
           if(length(written_mask) = 11, written_mask, padded_mask) AS trusted_mask
    FROM benefits WHERE programme = 'vbid' AND plan_year = 2024
    QUALIFY bool_or(trusted_mask <> padded_mask) OVER (PARTITION BY bid_id))
SELECT bid_id, {_sum_score_sql("padded_mask[position_no] = '1'")} AS score_as_shifted,
       {_sum_score_sql("trusted_mask[position_no] = '1'")} AS score_as_written
FROM shown s JOIN filed f ON f.filed_id IS NOT DISTINCT FROM s.filed_id AND f.plan_year = s.plan_year
LEFT JOIN links USING (programme)
LEFT JOIN (SELECT * RENAME (prevalence AS worth) FROM prevalence) USING (state_name, county, cms_data)
GROUP BY ALL"""

SCORE_CONTRIBUTIONS = f"""{SCORING_TABLES}
SELECT state_name, county, filed_id AS bid_id, programme, position_no, cms_data, count(*) AS hits, prevalence,
       sum(worth) AS contribution
FROM hits LEFT JOIN (SELECT state_name, county, cms_data, sum(prevalence) AS prevalence FROM prevalence GROUP BY ALL)
    USING (state_name, county, cms_data)
WHERE plan_year = 2024 GROUP BY ALL"""

BEST_PLANS = f"""{SCORING_TABLES}
SELECT state_name, county,
       row_number() OVER (counties ORDER BY round(combined_score, 6) DESC, bid_id)::INT AS plan_rank,
       bid_id, combined_score, count(*) OVER counties AS plan_count
FROM (SELECT state_name, county, bid_id, {_sum_score_sql("true")} AS combined_score FROM scored
      WHERE plan_year = 2024 AND '0' NOT IN (state_name, county, bid_id) GROUP BY ALL)
WINDOW counties AS (PARTITION BY state_name, county)
QUALIFY plan_rank <= 3"""

CONDITION_COVERAGE = f"""{SCORING_TABLES},
sold AS (SELECT DISTINCT state_name, county, bid_id FROM listings WHERE plan_year = 2024 AND COLUMNS(*) IS NOT NULL),
targets AS (
    SELECT DISTINCT bid_id, cms_data, true AS covers FROM flags JOIN links USING (programme, position_no)
    WHERE plan_year = 2024)
SELECT state_name, county, cms_data, prevalence, count(*) AS plan_count, count(covers) AS covering_plans
FROM (SELECT *, unnest((SELECT list(cms_data) FROM conditions)) AS cms_data FROM sold)
LEFT JOIN targets USING (bid_id, cms_data)
LEFT JOIN (SELECT state_name, county, cms_data, avg(prevalence) AS prevalence FROM prevalence GROUP BY ALL)
    USING (state_name, county, cms_data)
GROUP BY ALL"""

POSITION_WEIGHTS = f"""{SCORING_TABLES},
places AS (
    SELECT *, unnest((SELECT list(positions) FROM positions), recursive := true)
    FROM (SELECT DISTINCT state_name, county FROM county_prevalence) WHERE COLUMNS(*) IS NOT NULL)
SELECT * REPLACE (coalesce(link_count, 0) AS link_count, coalesce(weight, 0) AS weight)
FROM places
LEFT JOIN (SELECT programme, position_no, count(*) AS link_count
           FROM links JOIN conditions USING (cms_data) GROUP BY ALL) USING (programme, position_no)
LEFT JOIN (SELECT state_name, county, programme, position_no, sum(prevalence) AS weight
           FROM links JOIN prevalence USING (cms_data) GROUP BY ALL)
    USING (state_name, county, programme, position_no)"""

_FLAGS = ", ".join(
    f"CASE WHEN {i} <= width AND padded_mask[{i}] IN ('0', '1') THEN padded_mask[{i}]::INT END AS pos_{i}"
    for i in range(1, 21)
)
DECODED_MASKS = f"""{SCORING_TABLES}
SELECT bid_id, programme, plan_year, pbp_vbid_group_id, padded_mask, {_FLAGS} FROM benefits"""

PADDED_MASKS = f"{SCORING_TABLES} SELECT programme, padded_mask FROM benefits"

PLAN_FLAGS = f"""{SCORING_TABLES}
SELECT bid_id, plan_year, string_agg(flag, '' ORDER BY position_no) AS flags
FROM (SELECT bid_id, plan_year, position_no, max(if(padded_mask[position_no] = '1', '1', '0')) AS flag
      FROM benefits JOIN positions USING (programme)
      WHERE programme = 'ssbci' AND bid_id IS NOT NULL AND plan_year IS NOT NULL GROUP BY ALL)
GROUP BY bid_id, plan_year"""

RANKED_MASKS = f"""{SCORING_TABLES}
SELECT *, row_number() OVER (PARTITION BY programme, stage ORDER BY row_count DESC, mask_text) AS frequency_rank
FROM (SELECT programme, 'raw' AS stage, coalesce(states_mask, '0') AS mask_text, count(*) AS row_count
      FROM benefits GROUP BY ALL
      UNION ALL
      SELECT programme, 'padded', padded_mask, count(*) FROM benefits GROUP BY ALL)"""

WIDTH_AUDIT = f"""{SCORING_TABLES}
SELECT programme, plan_year, count(*) AS row_count,
       count(*) FILTER (states_mask IS NULL) AS null_masks,
       count(states_mask) FILTER (written_mask IS NULL) AS non_numeric,
       count(written_mask) FILTER (length(digits) < width) AS short_masks,
       count(written_mask) FILTER (length(digits) = width) AS full_width,
       count(written_mask) FILTER (length(digits) > width) AS too_long,
       count(written_mask) FILTER (regexp_matches(digits, '[2-9]')) AS odd_digits
FROM benefits GROUP BY ALL"""

SHIFTED_MASKS = f"""{SCORING_TABLES}
SELECT *, len([i FOR i IN range(1, 12) IF written_mask[i] <> scored_mask[i]])::INT AS positions_changed
FROM (SELECT bid_id, plan_year, pbp_vbid_group_id, written_mask, written_mask[2:] || '0' AS scored_mask
      FROM benefits WHERE programme = 'vbid' AND length(written_mask) = 11 AND written_mask[1] = '0' AND digits <> '0')
"""

YEARLY_CHANGES = f"""{SCORING_TABLES},
held AS (
    SELECT bid_id, programme, plan_year,
           coalesce(list(DISTINCT position_no) FILTER (padded_mask[position_no] = '1'), []) AS places
    FROM benefits JOIN positions USING (programme) GROUP BY ALL)
SELECT bid_id, programme, plan_year, (len(this) - kept)::INT AS added, (len(last) - kept)::INT AS dropped, kept
FROM (SELECT a.bid_id, a.programme, a.plan_year, a.places AS this, b.places AS last,
             len(list_intersect(a.places, b.places))::INT AS kept
      FROM held a
      JOIN held b ON a.bid_id = b.bid_id AND a.programme = b.programme AND a.plan_year = b.plan_year::BIGINT + 1)"""

FREQUENT_ITEMSETS = f"""{SCORING_TABLES},
masks AS (
    SELECT programme, padded_mask, count(*) AS copies, sum(count(*)) OVER (PARTITION BY programme) AS programme_rows
    FROM benefits GROUP BY programme, padded_mask),
subsets AS (
    SELECT *, []::INT[] AS places FROM masks
    UNION ALL
    SELECT s.* REPLACE (list_append(places, position_no) AS places)
    FROM subsets s JOIN positions p ON p.programme = s.programme
    WHERE position_no > coalesce(places[-1], 0) AND padded_mask[position_no] = '1'
    QUALIFY 20 * sum(copies) OVER (PARTITION BY s.programme, s.places, position_no) >= programme_rows)
SELECT programme, array_to_string(places, ',') AS position_set, len(places)::INT AS set_size,
       sum(copies)::BIGINT AS row_count, sum(copies) / min(programme_rows) AS support
FROM subsets WHERE len(places) > 0 GROUP BY programme, places"""

ALL_LISTINGS = f"{SCORING_TABLES} SELECT * FROM listings"

_NULLIFY_NA_TEMPLATE = "CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan') THEN {0} END AS {0}"
STAGED_BENEFITS = f"""
SELECT * REPLACE ({", ".join(map(_NULLIFY_NA_TEMPLATE.format, ["bid_id", "programme", "states_mask"]))}) FROM plan_benefits"""

SINGLE_PLAN_ROWS = "SELECT * FROM plan_benefits WHERE bid_id = 'H10000_001_0'"

FIRST_BENEFIT_ROWS = """
SELECT row_number() OVER (PARTITION BY programme ORDER BY bid_id, plan_year, pbp_vbid_group_id, states_mask)::INT
           AS row_no, *
FROM plan_benefits QUALIFY row_no <= 2"""
