"""Add a licence or provenance notice to a corpus of source files and notebooks."""
