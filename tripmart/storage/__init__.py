"""Parquet tables with atomic commits, and the shared scratch folder."""
