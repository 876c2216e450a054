"""Structured Streaming versions of the ingest, case and rollup jobs."""
