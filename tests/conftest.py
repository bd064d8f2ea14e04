"""Shared fixtures for the Spark session and test datasets."""

import os
import re

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import DataFolder
from tidemill.runtime import build_session, create_literal_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tidemill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone far from UTC to catch jobs that apply it to arrival timestamps.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Fail the test if the optimizer turns a join into a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a function that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so that small tables are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def data_dir(tmp_path):
    """Return a function that writes or overwrites small tables in a data directory and returns its path."""

    def write_tables(**tables):
        (tmp_path / "data").mkdir(exist_ok=True)
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / "data" / f"{name}.parquet")
        return str(tmp_path / "data")

    return write_tables


@pytest.fixture
def scans_of(spark, settings):
    """Return a function that lists the columns and pushed filters of each scan of a table since the test started."""
    settings({"spark.sql.maxMetadataStringLength": "5000"})

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return {
            e.executionId(): e for e in map(executions.apply, range(executions.size()))
        }

    def get_scans(table):
        plans = [
            e.physicalPlanDescription()
            for exec_id, e in get_recent_executions().items()
            if exec_id > baseline_id
        ]
        nodes_by_plan = [
            set(re.findall(rf"Location: .*/{table}\.parquet.*\n((?:.+\n)+)", plan))
            for plan in plans
        ]
        return [node for nodes in nodes_by_plan for node in nodes]

    baseline_id = max(get_recent_executions(), default=-1)
    return get_scans


@pytest.fixture(scope="session")
def typical():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return DataFolder(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward(typical, tmp_path_factory):
    return DataFolder(
        write_edge_case_tables(typical.folder, tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="session")
def empty(typical, tmp_path_factory):
    return DataFolder(
        write_empty_tables(typical.folder, tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(params=["typical", "awkward", "empty"])
def any_data(request):
    return request.getfixturevalue(request.param)
