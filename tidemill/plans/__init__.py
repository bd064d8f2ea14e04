"""Batch jobs, with one package per domain.

In each package, ``queries`` runs the jobs against a data directory, and ``duckdb_sql`` provides equivalent SQL that
the tests use as a reference implementation.
"""
