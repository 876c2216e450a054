"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Timestamps are instants and text forms use UTC, so the session zone is
    UTC; adaptive execution re-plans joins and splits skewed partitions at
    run time. Stored steps are compressed to a few bytes a row, so files are
    read in small splits: a task that groups by a nearly unique key keeps all
    rows of its split in memory. For the same reason shuffles start with many
    partitions, which are merged up to a small size: sorted for a window, their
    rows take twelve times the memory that they take on the way.

    Parsing a log row takes more code than the JVM compiles as one method, so
    such steps are left to Spark's expression code, which is split into small ones.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "256")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def build(app_name: str = "caseledger", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session for command-line runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when the session names none: lineage cuts and streaming state
    must live on storage every executor can reach, so no local default is
    invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/caseledger/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that the cluster reads."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def stored(df):
    """Write ``df`` to a new folder under the shared checkpoint folder and continue from there.

    For wide tables that several steps read: unlike a checkpoint, the copy is
    compressed, and each step reads only the columns that it uses.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialize ``df`` in the shared checkpoint folder and continue from it.

    Long multi-stage jobs cut their lineage after the expensive shared step,
    so a lost executor re-reads the checkpoint instead of replaying the whole
    plan. Reliable checkpoints only; never executor-local storage.
    """
    checkpoint_root(spark or df.sparkSession)
    return df.checkpoint(eager=True)
