"""Operators: the ingest chain, case reconstruction, rollups, filters, annotations and backfills."""
