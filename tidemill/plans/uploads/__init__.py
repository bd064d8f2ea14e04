"""Readers for files uploaded by analysts: mapping workbooks and four types of CSV file."""
