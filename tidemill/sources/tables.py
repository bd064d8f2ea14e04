"""Input table schemas, and readers that load tables from a data directory, a path or the catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.columns import trim_headers
from tidemill.sources.csv_files import read_csv_strings
from tidemill.sources.storage import Storage

# A DataFrame, the name of a catalog table, a SQL query, or the path of Parquet or CSV files.
type Source = DataFrame | str

# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20

# Schemas of unlisted tables are inferred from their files: the prevalence table has one column per condition, and
# the enrollment feed is validated against the fact table at load time.
SCHEMAS = {
    "ad_delivery": """
        campaign_id bigint, dma string, buy string, brand string, bda_start_week date, bda_end_week date,
        client_code string, product_code string, fiscal_year string, quarter_month string, campaign_name string,
        media_channel string, media_subchannel string, campaign_objective string, campaign_target string,
        estimate_description string, estimate_number string, product_code_brand_name string, impressions bigint,
        loaded_at timestamp_ntz""",
    "product_map": "map_code string, new_bda_brand_names string, refresh_qtr string",
    "campaign_hierarchy": """
        campaign_id bigint, event_key string, event_name string, hispanic string, campaign string, chapter string,
        brand_chapter string, mt_brand string, buy string, product_code_brand_name string""",
    "plan_benefits": "bid_id string, programme string, plan_year int, pbp_vbid_group_id int, states_mask string",
    "plan_landscape": "key_segment1 string, state_name string, county string, plan_year int",
    "mapping_sheets": "sheet string, idx bigint, pos_add_ben string, cms_data string",
    "client_orgs": "client_id bigint, client_name string, is_predicted boolean",
    "user_details": """
        user_id string, user_name string, first_name string, last_name string, client_id bigint,
        loaded_at timestamp_ntz""",
    "source_files": "file_path string, file_text string",
    "uploaded_files": "file_path string, feed string, file_bytes binary",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return _read_parquet(spark, get_table_path(data_dir, name), name)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition evenly if the input files would leave most cores idle. Use before work that justifies a shuffle.

    A table with enough files or row groups is returned unchanged, so the shuffle size is bounded by the cluster size.
    Round-robin partitioning avoids key skew, and Spark sorts each task's rows first, so retries are deterministic.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores / 2:
        return df
    num_row_groups = sum(
        1 + Storage(spark).size(unquote(file)) // _ROW_GROUP_BYTES for file in files
    )
    return df.repartition(num_cores) if num_row_groups < num_cores / 2 else df


def is_csv(source: Source) -> bool:
    """Return whether ``source`` is a CSV file, directory or glob pattern."""
    return isinstance(source, str) and source.rstrip("/").lower().endswith(".csv")


def open_source(
    spark: SparkSession,
    source: Source,
    name: str,
    encoding: str = "utf-8",
    parameters: Mapping[str, Any] | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Load the input table ``name`` from ``source``.

    A SQL query's ``:markers`` are bound to ``parameters``, never interpolated. A path ending in ``.csv`` is read as
    strings, with trimmed headers and missing-value tokens as null. Any other path is Parquet, and a bare name is a
    catalog table or view. Parquet is read with its declared schema unless ``all_columns`` is set.
    """
    if not isinstance(source, str):
        return source
    if re.match(r"\s*(SELECT|WITH)\s", source, re.IGNORECASE):
        return spark.sql(source, args=dict(parameters or {}))
    if is_csv(source):
        return trim_headers(read_csv_strings(spark, source, encoding))
    if "/" in source or source.endswith(".parquet"):
        return (
            spark.read.parquet(source)
            if all_columns
            else _read_parquet(spark, source, name)
        )
    return spark.table(source)


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)
