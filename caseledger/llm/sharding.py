"""Deal documents into shards of nearly equal bytes by a minimax contiguous partition.

Texts are ordered by hash, and their first bits name an atomic group, so equal
texts share one. The driver sees only the groups' total sizes, at most
``2 ** GROUP_BITS`` numbers whatever the table's size. It searches for the
smallest capacity under which the ordered groups fit the shards, checking each
guess greedily, and cuts there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger import session

GROUP_BITS = 17
#: Parts that a shard's rows are numbered in, each by one task.
_PARTS = 4096


def group_of(text: Column) -> Column:
    """The atomic group of a text; all null texts are one text."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int")


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ordered ``sizes`` fit into ``shards`` contiguous parts."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        guess = (low + high) // 2
        low, high = (low, guess) if _packed(ends, shards, guess) else (guess + 1, high)
    return low


def _packed(ends: np.ndarray, shards: int, capacity: int) -> bool:
    filled = 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, filled + capacity, side="right"))
        if at == len(ends):
            return True
        filled = int(ends[at - 1]) if at else 0
    return False


def cut(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard ends in the ordered groups (exclusive), no shard above the smallest capacity.

    Within that capacity, a shard ends where it comes closest to an equal share
    of what is left.
    """
    if not len(sizes):
        return [0] * shards
    capacity, ends = smallest_capacity(sizes, shards), np.concatenate([[0], np.cumsum(sizes)])
    # From the right: the earliest place at which the shards after this one can take over.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        first = max(start, earliest[left - 1])
        last = int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1
        share = ends[start] + (ends[-1] - ends[start]) / left
        start = first + int(np.argmin(np.abs(ends[first:last + 1] - share)))
        cuts.append(start)
    return cuts


def assign(documents: DataFrame, shards: int = 24, overhead: int = 8, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Each row's id, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, its gapless place in the shard.

    ``size`` is the text's UTF-8 bytes (none for null) plus ``overhead``. Equal
    texts share a shard. Repeated rows and null ids get slots of their own;
    other columns are not read; an empty table gives no rows.
    """
    text = F.col(text_column)
    rows = session.cut_lineage(documents.select(
        F.col(id_column).alias("row_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), group_of(text).alias("group")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).toPandas().sort_values("group")
    cuts = cut(groups["size"].to_numpy(np.int64), shards)
    # A shard holds the groups below its bound and not below the one before.
    bounds = [int(groups["group"].iloc[c]) if c < len(groups) else 1 << GROUP_BITS for c in cuts[:-1]]
    shard = sum((F.when(F.col("group") >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    placed = rows.select("row_id", "size", "text_crc32", shard.alias("shard"),
                         F.pmod(F.xxhash64("row_id", "text_crc32", "size"), F.lit(_PARTS)).alias("part"))
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_id", "text_crc32"))
    return placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "part"]).select(
        F.col("row_id").alias(id_column), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("start") + F.col("within") - 1).alias("slot"))
