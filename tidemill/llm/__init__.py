"""Corpus preprocessing for language model training: filtering, deduplication, scoring, packing and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as
empty, null or duplicate IDs are preserved, other columns are ignored or passed through unchanged regardless of name,
and empty input produces empty output. Words are delimited by ASCII whitespace (space and U+0009 to U+000D).

Nothing else in the library imports this package.
"""
