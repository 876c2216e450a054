"""What jobs can rely on, whatever the session was started with."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseledger import session


def test_long_steps_are_left_to_code_that_the_jvm_compiles(spark):
    """HotSpot interprets methods of more than 8,000 bytes."""
    assert int(session.prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_large_shuffles_are_dealt_to_more_tasks(spark):
    """A session that starts with few shuffle partitions still gets tasks of a bounded size."""
    rows = session.prepare(spark).range(1_000_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    sizes = rows.repartition("key").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in sizes) == 1_000_000
