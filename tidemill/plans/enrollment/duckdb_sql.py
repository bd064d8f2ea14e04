"""DuckDB SQL equivalents of the enrollment jobs, each computed from the full feed in a single batch."""

from __future__ import annotations

from tidemill.plans.duckdb_sql import trim_sql

_INT_COLUMNS = ["plan_year", "is_terminated", "is_out_of_area", "is_star_enr"]
_DOUBLE_COLUMNS = """enrollments stability_index other_dual_full_medicaid_benefit qdwi qi qmb_only
    qmb_plus_full_medicaid_benefits slmb_only slmb_plus_full_medicaid_benefits snp_eligibles""".split()
_KEY = "key_cp_id, fips_state_county_code, plan_year, report_month"
_IS_INITIAL_LOAD = "loaded_at < '2024-01-01'"
_MERGE_ACTION = f"""
    CASE WHEN bool_and({_IS_INITIAL_LOAD}) OVER versions THEN 'kept'
         WHEN bool_or({_IS_INITIAL_LOAD}) OVER versions THEN 'updated' ELSE 'inserted' END AS merge_action"""
_USER_TOO_LONG = """
    coalesce(length(user_id) > 100 OR greatest(length(user_name), length(first_name), length(last_name)) > 50, false)"""

_CASTS = [
    f"try_cast({trim_sql(column)} AS {sql_type}) AS {column}"
    for sql_type, columns in (("INT", _INT_COLUMNS), ("DOUBLE", _DOUBLE_COLUMNS))
    for column in columns
]

TYPED_FEED = rf"""
WITH
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM enrollment_feed),
cells AS (
    SELECT *, {trim_sql("bad_value")} AS bare
    FROM numbered UNPIVOT (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, loaded_at))))),
misfits AS (
    SELECT row_no, column_name, bad_value,
           CASE WHEN column_name IN {_INT_COLUMNS} THEN
                    CASE WHEN bare <> '' AND (NOT regexp_full_match(bare, '[+-]?[0-9]+')
                                              OR try_cast(bare AS INT) IS NULL) THEN 'not_int' END
                WHEN column_name IN {_DOUBLE_COLUMNS} THEN
                    CASE WHEN bare <> '' AND (NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                              OR isfinite(try_cast(bare AS DOUBLE)) IS NOT TRUE) THEN 'not_double' END
                WHEN length(bad_value) > if(column_name IN ('parent_organization', 'plan_name', 'plan_status'), 500, 50)
                    THEN 'too_long' END AS reason
    FROM cells WHERE reason IS NOT NULL),
typed AS (SELECT * EXCLUDE (row_no) REPLACE ({", ".join(_CASTS)}), row_no NOT IN (SELECT row_no FROM misfits) AS fits
          FROM numbered)
"""

FACT_ROWS = f"{TYPED_FEED} SELECT * EXCLUDE (loaded_at, fits) FROM typed WHERE fits"

TYPE_VIOLATIONS = f"{TYPED_FEED} SELECT column_name, bad_value, reason, count(*) AS row_count FROM misfits GROUP BY ALL"

DIMENSION_MEMBERS = """
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY member_name, member_code NULLS FIRST) AS member_id,
       member_name, member_code
FROM (SELECT DISTINCT dimension, member_name, if(dimension = 'county', code, NULL) AS member_code
      FROM (SELECT state_name AS state, county, eghp AS ind_group_plans, offers_part_d AS mapdp,
                   parent_organization AS organization, plan_type, special_needs_plan_type AS snp,
                   fips_state_county_code AS code FROM enrollment_feed)
      UNPIVOT (member_name FOR dimension IN (COLUMNS(* EXCLUDE (code)))))
WHERE length(member_name) <= if(dimension = 'organization', 100, 50) AND coalesce(length(member_code), 0) <= 10"""

COUNTIES_BY_LOAD = f"""
SELECT row_number() OVER (ORDER BY load_no, county, county_code NULLS FIRST) AS county_id, *
FROM (SELECT county, fips_state_county_code AS county_code, min(if({_IS_INITIAL_LOAD}, 1, 2)) AS load_no FROM enrollment_feed
      WHERE length(county) <= 50 AND coalesce(length(fips_state_county_code), 0) <= 10 GROUP BY ALL)"""

CLIENT_OUTCOMES = """
SELECT *, CASE WHEN client_id IS NULL THEN 'null_key'
               WHEN count(*) OVER (PARTITION BY client_id) > 1 THEN 'duplicate_key'
               WHEN length(client_name) > 50 THEN 'too_long' ELSE 'loaded' END AS outcome
FROM client_orgs"""

USER_OUTCOMES = f"""
SELECT * EXCLUDE (loaded_at),
       CASE WHEN user_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY user_id) > 1 THEN 'duplicate_key'
            WHEN {_USER_TOO_LONG} THEN 'too_long'
            WHEN client_id IS NOT NULL
                 AND client_id NOT IN (SELECT client_id FROM ({CLIENT_OUTCOMES}) WHERE outcome = 'loaded')
                THEN 'unknown_client'
            ELSE 'loaded' END AS outcome
FROM user_details"""

CURRENT_USERS = f"""
SELECT * EXCLUDE (loaded_at), {_MERGE_ACTION}
FROM user_details
WHERE user_id IS NOT NULL AND NOT {_USER_TOO_LONG}
  AND (client_id IS NULL OR client_id IN (SELECT client_id FROM client_orgs))
WINDOW versions AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    versions ORDER BY loaded_at DESC, user_name DESC, first_name DESC, last_name DESC, client_id DESC) = 1"""

PLAN_STATUSES = """
SELECT key_cp_id AS bid_id, is_terminated::INT AS is_terminated
FROM (SELECT *, list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '), report_month)
                    AS month_no FROM enrollment_feed)
WHERE length(key_cp_id) <= 30 AND regexp_full_match(plan_year, '[0-9]{4}') AND month_no > 0
  AND is_terminated IN ('0', '1')
QUALIFY row_number() OVER (
    PARTITION BY key_cp_id ORDER BY plan_year DESC, month_no DESC, loaded_at DESC, is_terminated DESC) = 1"""

CURRENT_ENROLLMENT = f"""
SELECT {_KEY}, enrollments, loaded_at, {_MERGE_ACTION}
FROM enrollment_feed WHERE COLUMNS({_KEY.split(", ")}) IS NOT NULL
WINDOW versions AS (PARTITION BY {_KEY})
QUALIFY row_number() OVER (versions ORDER BY loaded_at DESC, enrollments DESC) = 1"""

PLAN_SIZES = """
SELECT key_cp_id, count(*) AS row_count, count(DISTINCT fips_state_county_code) AS county_count
FROM enrollment_feed GROUP BY ALL"""

DUPLICATE_ROWS = f"""
SELECT {_KEY}, enrollments, loaded_at, count(*) OVER (PARTITION BY {_KEY}) AS occurrences
FROM enrollment_feed QUALIFY occurrences > 1"""

CONFLICTING_USER_IDS = f"""
SELECT user_id,
       CASE WHEN user_id IS NULL THEN 'null_key' WHEN existing_rows > 0 THEN 'already_stored'
            WHEN new_rows > 1 THEN 'repeated_in_load' END AS reason, new_rows, existing_rows
FROM (SELECT user_id, count(*) FILTER (NOT {_IS_INITIAL_LOAD}) AS new_rows, count(*) FILTER ({_IS_INITIAL_LOAD}) AS existing_rows
      FROM user_details GROUP BY ALL)
WHERE new_rows > 0 AND reason IS NOT NULL"""

USERS_WITHOUT_CLIENT = """
SELECT * EXCLUDE (loaded_at) FROM user_details ANTI JOIN client_orgs USING (client_id) WHERE client_id IS NOT NULL"""

MISSING_REQUIRED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS violations, violations = 0 AS passed FROM {table}"""
    for table, column in (
        ("client_orgs", "client_id"),
        ("user_details", "user_id"),
        ("region", "r_name"),
    )
)

DEPLOYED_TABLES = f"""
SELECT 'EnrollmentTrends' || subject AS table_name, column_count, subject || 'ID' AS primary_key, true AS has_identity,
       count(member_id) AS row_count
FROM (VALUES ('State', 'state', 3), ('County', 'county', 3), ('IndGroupPlans', 'ind_group_plans', 2),
             ('MAPDP', 'mapdp', 2), ('Organization', 'organization', 2), ('PlanType', 'plan_type', 2),
             ('SNP', 'snp', 2)) t(subject, dimension, column_count)
LEFT JOIN ({DIMENSION_MEMBERS}) USING (dimension) GROUP BY subject, column_count
UNION ALL SELECT 'TrendsCwWithPredictions', 32, NULL, false, count(*) FROM ({FACT_ROWS})
UNION ALL SELECT 'ClientOrgDetails', 3, 'ClientID', true, count(*) FROM ({CLIENT_OUTCOMES}) WHERE outcome = 'loaded'
UNION ALL SELECT 'UserDetails', 5, 'UserId', false, count(*) FROM ({USER_OUTCOMES}) WHERE outcome = 'loaded'
UNION ALL SELECT 'EnrollmentTrendsTerminatedPlans', 2, 'BidId', false, count(*) FROM ({PLAN_STATUSES})
UNION ALL SELECT 'EnrollmentTrendsSalesRegion', 2, 'SalesRegionID', true, count(DISTINCT r_name)
          FROM region WHERE length(r_name) <= 50"""
