"""The landed webhook log: one row per delivered request, ``(seq, received_at, body)``.

The log is the only input of the ingest, case and rollup jobs. ``seq`` is a
unique arrival number and ``received_at`` (the event time of every metric)
never decreases as ``seq`` grows. Bodies are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import schemas
from caseledger.functions.timeutil import to_millis
from caseledger.sources.tables import table_path

FORMATS = ("parquet", "json")


def read_event_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a landed log as Parquet or JSON lines with the fixed three-column schema.

    Nothing is inferred, dropped or merged: repeated bodies stay separate
    rows. ``received_at`` is truncated to whole milliseconds.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown log format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(schemas.EVENT_LOG)
    if fmt == "json":
        raw = reader.option("mode", "PERMISSIVE").json(path)
    else:
        raw = reader.parquet(path)
    return normalize_log(raw)


def stream_event_log(spark: SparkSession, path: str, fmt: str = "parquet", glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of log files, Parquet or JSON lines, as a stream of new files with the fixed schema."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown log format {fmt!r}; expected one of {FORMATS}")
    reader = spark.readStream.schema(schemas.EVENT_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def waiting_log(spark: SparkSession, path: str, fmt: str = "parquet", glob: str | None = None) -> DataFrame:
    """The files that :func:`stream_event_log` finds, as a table."""
    reader = spark.read.schema(schemas.EVENT_LOG)
    return (reader.option("pathGlobFilter", glob) if glob else reader).format(fmt).load(path)


def normalize_log(raw: DataFrame) -> DataFrame:
    """Project a raw landing onto ``(seq, received_at, body)`` with millisecond times."""
    return raw.select(
        F.col("seq").cast("long").alias("seq"),
        to_millis(F.col("received_at")).alias("received_at"),
        F.col("body").cast("string").alias("body"),
    )


def read_log_table(spark: SparkSession, tables_dir: str, name: str = "webhook_log") -> DataFrame:
    """The log stored as ``<tables_dir>/<name>.parquet``."""
    return read_event_log(spark, table_path(tables_dir, name), "parquet")


def write_event_log_json(log: DataFrame, path: str) -> None:
    """Land a log as JSON lines (ISO-8601 UTC receive times), replacing the folder."""
    (log.select("seq", "received_at", "body")
        .write.mode("overwrite")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .json(path))
