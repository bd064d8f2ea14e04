"""Load clients and their users, enforcing primary key, length and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by
from tidemill.operators.constraints import (
    LOADED,
    ConstraintViolation,
    TableSpec,
    load_outcomes,
)
from tidemill.operators.ordering import order_by_keys
from tidemill.plans.enrollment.tables import CLIENTS, USERS
from tidemill.runtime import materialize
from tidemill.sources.catalog import CatalogTable
from tidemill.sources.parquet_files import write_table
from tidemill.sources.versioned import VersionedTable

type Table = CatalogTable | VersionedTable


def load_clients(
    feed: DataFrame, clients: Table, quarantine: str, strict: bool = False
) -> DataFrame:
    """Append the clients that satisfy all constraints, and return every feed row with its ``outcome``.

    Rejected rows are written under ``quarantine``. In ``strict`` mode, any rejected row raises ``ConstraintViolation``
    instead, and nothing is written.
    """
    outcomes_df = _enforce_constraints(
        load_outcomes(feed, CLIENTS, clients.read()), CLIENTS, strict
    )
    return _write_outcomes(outcomes_df, CLIENTS, clients, quarantine)


def load_users(
    feed: DataFrame,
    users: Table,
    clients: Table,
    quarantine: str,
    strict: bool = False,
    client_feed: DataFrame | None = None,
) -> DataFrame:
    """Load users in the same way as ``load_clients``. A non-null ``client_id`` must reference a loaded client.

    If given, ``client_feed`` is loaded first. Both feeds are validated before either is written, so a strict load that
    fails user validation writes no clients.
    """
    clients_df = clients.read()
    if client_feed is not None:
        client_outcomes_df = _enforce_constraints(
            load_outcomes(client_feed, CLIENTS, clients_df), CLIENTS, strict
        )
        clients_df = clients_df.unionByName(
            _filter_loaded(client_outcomes_df).select(*clients_df.columns)
        )
    user_outcomes_df = _enforce_constraints(
        load_outcomes(feed, USERS, users.read(), clients_df), USERS, strict
    )
    if client_feed is not None:
        _write_outcomes(client_outcomes_df, CLIENTS, clients, quarantine)
    return _write_outcomes(user_outcomes_df, USERS, users, quarantine)


def _enforce_constraints(
    outcomes_df: DataFrame, spec: TableSpec, strict: bool
) -> DataFrame:
    outcomes_df = materialize(outcomes_df)
    if strict and (
        violations := sorted(
            count_by(_filter_rejected(outcomes_df), ["outcome"]).collect()
        )
    ):
        raise ConstraintViolation(
            f"{spec.name}: "
            + ", ".join(f"{count} {outcome}" for outcome, count in violations)
        )
    return outcomes_df


def _write_outcomes(
    outcomes_df: DataFrame, spec: TableSpec, table: Table, quarantine: str
) -> DataFrame:
    # Append to the table last: once the rows are stored, a retry would reject them all as duplicates.
    write_table(_filter_rejected(outcomes_df), f"{quarantine}/{spec.name}")
    table.append(order_by_keys(_filter_loaded(outcomes_df), [spec.primary_key]))
    return outcomes_df


def _filter_loaded(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.filter(F.col("outcome") == LOADED)


def _filter_rejected(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.filter(F.col("outcome") != LOADED)
