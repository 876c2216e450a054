"""Exact percentiles per group without holding a group's values in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.operators.scans import running_sums


def grouped_percentiles(values: DataFrame, group: str, value: str, shares: list[float], slice_width: int = 3600) -> DataFrame:
    """``group`` and ``percentiles``, one for each share, interpolated between neighbours like Spark's ``percentile``.

    Whole numbers are counted per value first. Their running counts then tell
    which values stand at the wanted ranks. They are summed up in slices of
    ``slice_width``, so a task sees at most that many values of a group. Nulls
    don't count; a group without values has no row.
    """
    counts = (values.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("value")).agg(F.count("*").alias("n"))
              .withColumn("slice", F.floor(F.col("value") / slice_width)))
    upto = running_sums(counts, [group], "value", "slice", {"upto": F.col("n")})
    ranked = upto.join(counts.groupBy(group).agg(F.sum("n").alias("total")), group)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.col("value")))

    place = [(F.col("total") - 1) * share for share in shares]
    found = ranked.groupBy(group).agg(F.first("total").alias("total"), F.array(
        *(F.struct(at(F.floor(p)).alias("below"), at(F.ceil(p)).alias("above")) for p in place)).alias("found"))
    between = [(F.floor(p) + 1 - p) * F.col("found")[i]["below"] + (p - F.floor(p)) * F.col("found")[i]["above"] for i, p in enumerate(place)]
    return found.select(group, F.array(*between).alias("percentiles"))
