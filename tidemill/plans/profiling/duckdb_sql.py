"""DuckDB SQL that computes the exact profile of the input tables."""

from __future__ import annotations

_PROFILED_TABLES = "ad_delivery product_map campaign_hierarchy plan_benefits plan_landscape mapping_sheets county_prevalence"

INPUT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, name AS column_name, cid + 1 AS column_no,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
           row_count, filled_count, row_count - filled_count AS missing_count
    FROM (SELECT *, (SELECT count(*) FROM {table}) AS row_count FROM pragma_table_info('{table}'))
    JOIN (SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                            THEN COLUMNS(*) END) FROM {table})
         UNPIVOT (filled_count FOR name IN (COLUMNS(*))) USING (name)"""
    for table in _PROFILED_TABLES.split()
)
