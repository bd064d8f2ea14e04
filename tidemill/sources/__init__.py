"""Readers and writers for tables, CSV files, workbooks, published periods and stored tables."""
