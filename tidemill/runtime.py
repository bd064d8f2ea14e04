"""Spark session setup, the cluster's shared work directory and helpers for running jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    # Joins are written so that adaptive query execution can split a skewed key across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compress checkpoints and clean them up so they don't accumulate in long-running streams.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tidemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for. The launcher sets the master."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder that lasts until the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidemill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory for one run of ``job_name``."""
    return f"{get_shared_dir(spark)}/tidemill/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused without recomputation, even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but via a Parquet table, which gives the optimizer accurate size statistics.

    Use this for iterative joins. A checkpoint keeps the size estimate of its source plan, and each join
    multiplies that estimate, so after about a dozen iterations planning takes longer than execution.
    """
    path = new_work_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps a small write from leaving the cluster idle while a large one waits. The first failure is raised
    after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
