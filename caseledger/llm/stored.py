"""Intermediate tables in the cluster's shared folder, and joins that stay even when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger import session


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once as Parquet and go on from there: a lost executor reads it again."""
    path = session.scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def join_back(rows: DataFrame, table: DataFrame, keys: list[str], count: str, total: int, share: int = 1000) -> DataFrame:
    """Each of ``total`` rows with the one row of ``table`` that has its keys; rows without one are left out.

    ``count`` names the table's column with the number of rows per key. A key
    with more than a ``share``-th of all rows is dealt to several tasks, by
    copies of its table row. There are fewer than ``share`` such keys, so they
    can be broadcast, and fewer than twice as many copies.
    """
    parts = F.ceil(F.col(count) * share / F.lit(max(total, 1))).cast("int")
    hot = F.broadcast(table.where(F.col(count) * share > total).select(*keys, parts.alias("_parts")))
    dealt = rows.join(hot, keys, "left").withColumn(
        "_part", F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.monotonically_increasing_id(), F.col("_parts"))).cast("int"))
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.join(copies, [*keys, "_part"]).drop("_part", "_parts")
