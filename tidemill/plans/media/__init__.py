"""Quarterly refresh of weekly ad impressions, with data quality gates and related reports."""
