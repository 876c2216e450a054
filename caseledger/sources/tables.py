"""Readers for the stored tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseledger import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet with a fixed schema, so a landing with extra or reordered columns reads the same."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def stored_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service's exported case table (one row per case_id)."""
    return read_parquet(spark, table_path(tables_dir, "stored_cases"), schemas.STORED_CASE)


def legacy_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The oldest case snapshot, with only the original twelve columns."""
    return read_parquet(spark, table_path(tables_dir, "legacy_cases"), schemas.LEGACY_CASE)


def annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated chart annotations."""
    return read_parquet(spark, table_path(tables_dir, "annotations"), schemas.ANNOTATION)


def annotation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted creates, updates and deletes of annotations."""
    return read_parquet(spark, table_path(tables_dir, "annotation_changes"), schemas.ANNOTATION_CHANGE)
